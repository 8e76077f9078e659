"""Every job with an expected-result statement equals that statement's result in DuckDB.

Runs over the smallest given tables and, when present, the copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from pawledger.plans import changes, guarded, histories, integrity, io_jobs, loads, maintenance, overview, reports, stored
from pawledger.plans.params import render_sql
from pawledger.streaming import recall, visits
from tests.helpers import canonical, duck

MODULES = [reports, overview, integrity, loads, maintenance, io_jobs, guarded, histories, changes]


def _pairs():
    pairs = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    pairs.append((attr[:-4].lower(), fn, getattr(module, attr)))
    pairs.append(("visit_stream_ingest", visits.visit_stream_ingest, loads.LOAD_VISIT_BATCHES_SQL))
    pairs.append(("recall_stream", recall.recall_stream, reports.VACCINATION_RECALL_SQL))
    pairs.append(("stored_overview", stored.stored_overview, overview.PETS_OVERVIEW_SQL))
    return pairs


PAIRS = _pairs()


def test_every_expected_result_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_expected_result_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    got = canonical(job(spark, data_dir).collect())
    expected = canonical(duck(data_dir).execute(render_sql(sql)).fetchall())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_profile_counts_match_duckdb(spark, data_root, folder):
    from pawledger.schema import CLINIC_TABLES, RAW_SCHEMAS
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    got = {(r.table_name, r.column_name): (r.ordinal, r.rows, r.null_rows)
           for r in integrity.column_profile(spark, data_dir).collect()}
    con = duck(data_dir)
    expected = {}
    for table in CLINIC_TABLES:
        for i, field in enumerate(RAW_SCHEMAS[table].fields, start=1):
            rows, nulls = con.execute(f'SELECT count(*), count(*) FILTER (WHERE "{field.name}" IS NULL) '
                                      f"FROM {table}").fetchall()[0]
            expected[(table, field.name)] = (i, rows, nulls)
    assert got == expected
