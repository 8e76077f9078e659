"""Streaming jobs: stops and restarts, late and repeated messages, batches spanning triggers.

Each test writes made-up rows as arrival files one at a time, runs the stream
until it is caught up, stops it, adds more files and resumes from the same
checkpoint; the final table must equal the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pawledger.plans import loads, maintenance, reports
from pawledger.schema import RAW_SCHEMAS
from pawledger.sources.tables import read_table
from pawledger.sources.textio import same_multiset
from pawledger.streaming.common import run_available
from pawledger.streaming.owners import OwnerChangesStream, owner_changes_stream
from pawledger.streaming.recall import RECALL_COLUMNS, recall_stream, start_recall_stream
from pawledger.streaming.visits import VisitIngest, visit_stream_ingest
from tests.helpers import TS, D, change, owner, pet, price, vet, visit, write_tables

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
          "timestamp_ntz": pa.timestamp("us")}


def arrive(folder: str, name: str, table: str, rows: list[tuple], order: int) -> None:
    """Write one arrival file with a modification time that orders it after earlier ones."""
    schema = RAW_SCHEMAS[table]
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    pq.write_table(pa.table([pa.array(list(c), type=t) for c, t in zip(columns, arrow.types)], schema=arrow),
                   os.path.join(folder, name))
    stamp = 1_700_000_000 + order
    os.utime(os.path.join(folder, name), (stamp, stamp))


@pytest.fixture
def arrivals(tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    return str(folder)


def test_visit_stream_equals_batch_load_across_restarts(spark, tmp_path, arrivals):
    t0 = TS(2016, 1, 1, 9)
    first = [visit(1, D(2016, 1, 1), batch_id=1, loaded_at=t0), visit(2, D(2016, 1, 1), batch_id=1, loaded_at=t0)]
    second = [visit(1, D(2016, 1, 1), batch_id=1, loaded_at=t0 + dt.timedelta(minutes=30), vet_id=None),
              visit(108, D(2016, 1, 2), batch_id=2, loaded_at=t0 + dt.timedelta(days=1)),
              visit(2, D(2016, 1, 2), batch_id=2, loaded_at=t0 + dt.timedelta(days=1))]
    third = [visit(2, None, batch_id=3, loaded_at=t0 + dt.timedelta(days=2)),
             visit(2, None, batch_id=3, loaded_at=t0 + dt.timedelta(days=2))]
    parents = write_tables(spark, {"patients": [pet(1), pet(2)], "vet_staff": [vet(1)]})
    job = VisitIngest(spark, str(tmp_path / "ingest"), read_table(spark, parents, "patients"),
                      read_table(spark, parents, "vet_staff"))
    arrive(arrivals, "a.parquet", "visit_log", first, 1)
    arrive(arrivals, "b.parquet", "visit_log", second, 2)
    run_available(job.start(arrivals, max_files_per_trigger=1))
    assert job.history().count() == 3
    arrive(arrivals, "c.parquet", "visit_log", third, 3)
    run_available(job.start(arrivals, max_files_per_trigger=1))
    job.finish()
    job.finish()
    everything = write_tables(spark, {"patients": [pet(1), pet(2)], "vet_staff": [vet(1)],
                                      "visit_log": first + second + third})
    assert same_multiset(job.history(), loads.load_visit_batches(spark, everything))
    assert [tuple(r) for r in job.rejected().collect()] == [(2, "foreign_key:pet_id")]


def test_owner_stream_equals_batch_merge_with_late_and_repeated_messages(spark, tmp_path, arrivals):
    owners = [owner("1"), owner("2"), owner("3")]
    newer = change(1, "1", TS(2022, 1, 2), email="new@x.test")
    older = change(2, "1", TS(2022, 1, 1), email="old@x.test", city="Troy")
    parts = [[newer], [older, newer], [change(3, "2", TS(2022, 1, 1), op="delete"),
                                       change(4, "9", TS(2022, 1, 1), email="nobody@x.test"),
                                       change(5, "2", TS(2022, 1, 5), email="late@x.test")]]
    folder = write_tables(spark, {"clinic_owners": owners,
                                  "contact_updates": [c for part in parts for c in part]})
    base = loads.load_owners(spark, folder)
    job = OwnerChangesStream(spark, str(tmp_path / "owners"))
    arrive(arrivals, "1.parquet", "contact_updates", parts[0], 1)
    run_available(job.start(arrivals, max_files_per_trigger=1))
    arrive(arrivals, "2.parquet", "contact_updates", parts[1], 2)
    arrive(arrivals, "3.parquet", "contact_updates", parts[2], 3)
    run_available(job.start(arrivals, max_files_per_trigger=1))
    as_of = D(2026, 1, 2)
    streamed = job.owners(base, as_of)
    assert same_multiset(streamed, maintenance.apply_contact_updates(spark, folder, as_of))
    got = {r.owner_id: (r.email, r.city) for r in streamed.collect()}
    assert got == {"1": ("new@x.test", "Troy"), "3": ("ann@example.test", "Southfield")}


def test_recall_stream_adds_each_pair_once(spark, tmp_path, arrivals):
    statics = write_tables(spark, {"patients": [pet(1, kind="Dog"), pet(2, kind="Cat")],
                                   "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10)]})
    shot = visit(1, D(2016, 2, 29), "VACCINATIONS", "03")
    resent = visit(1, D(2016, 2, 29), "VACCINATIONS", "03", batch_id=9, loaded_at=TS(2016, 6, 1))
    out, checkpoint = str(tmp_path / "recall"), str(tmp_path / "recall_cp")

    def run():
        query = start_recall_stream(spark, arrivals, read_table(spark, statics, "patients"),
                                    read_table(spark, statics, "price_list"), out, checkpoint,
                                    max_files_per_trigger=1)
        run_available(query)

    arrive(arrivals, "1.parquet", "visit_log", [shot, shot, visit(2, D(2016, 3, 1), "VACCINATIONS", "03")], 1)
    run()
    arrive(arrivals, "2.parquet", "visit_log", [resent, visit(1, D(2017, 3, 1), "X", "03")], 2)
    run()
    got = spark.read.parquet(out).select(*RECALL_COLUMNS)
    everything = write_tables(spark, {"patients": [pet(1, kind="Dog"), pet(2, kind="Cat")],
                                      "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10)],
                                      "visit_log": [shot, shot, resent, visit(1, D(2017, 3, 1), "X", "03")]})
    assert same_multiset(got, reports.vaccination_recall(spark, everything))
    assert got.count() == 2


def test_streams_read_tables_stored_as_folders(spark):
    shot = visit(1, D(2016, 2, 29), "VACCINATIONS", "03")
    folder = write_tables(spark, {
        "patients": [pet(1)], "vet_staff": [vet(1)], "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10)],
        "visit_log": [shot, visit(1, D(2017, 3, 1))], "clinic_owners": [owner("1"), owner("2")],
        "contact_updates": [change(1, "2", TS(2022, 1, 1), op="delete")]})
    assert os.path.isdir(os.path.join(folder, "visit_log.parquet"))
    assert [r.procedure_date for r in recall_stream(spark, folder).collect()] == [D(2016, 2, 29)]
    assert visit_stream_ingest(spark, folder).count() == 2
    assert [r.owner_id for r in owner_changes_stream(spark, folder).collect()] == ["1"]


def test_recall_stream_over_an_empty_log_gives_no_row(spark):
    assert recall_stream(spark, write_tables(spark, {})).collect() == []
