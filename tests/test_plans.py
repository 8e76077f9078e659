"""Physical plans of the jobs: what must never appear at scale.

No Cartesian products, no row-at-a-time Python evaluation, no single-partition
exchange over raw visit rows, and visit scans that read only the columns a
job needs (the long free-text note column above all).
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.plans import guarded, integrity, loads, maintenance, overview, reports
from pawledger.sources.tables import read_table
from pawledger.sources.textio import multiset_comparison, parse_dump_lines
from tests.helpers import D, canonical, owner, pet, price, vet, visit, write_tables

JOBS = [
    *(getattr(reports, n) for n in (
        "top_cities", "kind_mix", "common_adult_ages", "busiest_quarters", "revenue_rollup", "top_procedures",
        "top_procedures_full_key", "top_spenders", "owner_billing_full_key", "low_revenue_procedures",
        "high_revenue_procedures", "salary_percentile", "oldest_of_kind", "age_histogram", "frequent_patients",
        "city_visit_costs", "pet_visit_costs", "pet_priciest_treatments", "treatments_by_description",
        "pet_most_expensive", "vaccination_recall", "type_share", "orphan_visits", "missing_emails",
        "contact_fallback", "contact_cards", "city_last_updated", "price_bands", "price_category_labels",
        "priciest_procedure", "avg_price_by_type", "gross_price_list", "staff_directory", "surgeon_pay",
        "payroll_summary", "vet_productivity", "max_contract_salary")),
    overview.pets_overview, overview.overview_by_vet, overview.overview_kind_cost, overview.overview_owner_pet,
    overview.overview_period_count,
    integrity.check_not_null, integrity.check_unique, integrity.check_range, integrity.check_foreign_keys,
    integrity.check_width, integrity.key_profile, integrity.column_profile,
    loads.load_owners, loads.load_patients, loads.load_price_list, loads.load_vet_staff, loads.load_visit_batches,
    loads.load_intake_files,
    maintenance.apply_contact_updates, maintenance.cascade_delete_owners, maintenance.cascade_update_owner_codes,
    maintenance.visit_due_dates, maintenance.owner_insert_notices, maintenance.fill_signup_dates,
    maintenance.fill_owner_contacts,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_scale_hazards(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if job.__name__ == "column_profile":
        return  # it profiles every column, the notes too
    for scan in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*visit_log", plan):
        assert "note" not in [column.split("#")[0] for column in scan.split(",")]


@pytest.mark.parametrize("job", [reports.top_spenders, reports.revenue_rollup, reports.owner_billing_full_key])
def test_priced_reports_join_visits_to_a_per_key_price_summary(spark, small_dir, job):
    lines = physical_plan(job(spark, small_dir)).splitlines()
    # The broadcast price side is an aggregate per join key (one row per key),
    # so the join with visits cannot multiply them.
    summaries = [i for i, line in enumerate(lines[:-1])
                 if "BroadcastExchange" in line and "HashAggregate(keys=[procedure_" in lines[i + 1]]
    assert summaries


def test_visit_reports_push_filters_into_the_scan(spark, small_dir):
    plan = physical_plan(reports.high_revenue_procedures(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(procedure_date", plan)
    plan = physical_plan(reports.pet_visit_costs(spark, small_dir, pet_id=1))
    assert "EqualTo(pet_id,1)" in plan


def test_nested_fields_are_pruned(spark, small_dir):
    plan = physical_plan(reports.staff_directory(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "first_name" not in schema and "surname" in schema


def test_a_citys_visits_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(reports, "VISITS_PER_TASK", 2)
    folder = write_tables(spark, {"clinic_owners": [owner("1")], "patients": [pet(1)],
                                  "price_list": [price(1, "CONSULTATION", "01", "Check", 10)],
                                  "visit_log": [visit(1, D(2016, 1, day)) for day in range(1, 31)]})
    got = reports.city_visit_costs(spark, folder)
    assert re.search(r"hashpartitioning\(pet_id#\d+L, 16\)", physical_plan(got))
    assert got.count() == 30


def test_copies_are_compared_without_a_shuffle_of_their_rows(spark):
    frame = spark.range(10).select("id", F.col("id").cast("string").alias("text"))
    compared = multiset_comparison(frame, frame)
    assert "hashpartitioning" not in physical_plan(compared)
    assert tuple(compared.first()) == (10, 10, True)


def test_dump_lines_are_split_once_for_all_columns(spark):
    lines = spark.createDataFrame([("1\t2\t3\t4",)], "value string").filter("value != ''")
    schema = T.StructType([T.StructField(c, T.LongType()) for c in "abcd"])
    got = parse_dump_lines(lines, schema)
    assert physical_plan(got).count("split(value") <= 2
    assert tuple(got.first()) == (1, 2, 3, 4)


def test_visits_are_judged_without_a_shuffle_of_their_rows(spark):
    folder = write_tables(spark, {"patients": [pet(1)], "vet_staff": [vet(1)],
                                  "visit_log": [visit(p, D(2016, 1, 1), vet_id=v) for p in (1, 2, None) for v in (1, 9, None)]})
    got = guarded.judged_visits(*[read_table(spark, folder, n) for n in ("visit_log", "patients", "vet_staff")])
    assert "hashpartitioning(pet_id" not in physical_plan(got)
    assert canonical((r.pet_id, r.vet_id, r.rule) for r in got.collect()) == canonical(
        [(p, v, rule) for p in (1, 2, None) for v, rule in
         [(1, "foreign_key:pet_id" if p == 2 else None)] * 2 + [(9, "foreign_key:pet_id" if p == 2 else "foreign_key:vet_id")]])
