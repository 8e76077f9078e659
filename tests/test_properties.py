"""Laws that hold whatever the data: partitioning independence, equivalence of
pre-aggregated plans with the plain join, ordering at scale, and fill laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pawledger.operators import ordering
from pawledger.operators.joins import match_keys, priced_visit_counts
from pawledger.plans import maintenance, overview, reports
from pawledger.sources.tables import ClinicTables
from tests.helpers import canonical


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return ClinicTables(spark, small_dir)


@pytest.mark.parametrize("match", ["subcode", "type", "full"])
def test_pre_aggregated_pricing_equals_plain_join(tables, match):
    keys = list(match_keys(match))
    visits, prices = tables.visit_log, tables.price_list
    plain = (visits.join(prices.select(*keys, "price"), keys)
             .groupBy("pet_id")
             .agg(F.count(F.lit(1)).alias("visit_rows"), F.count("procedure_date").alias("dated_visits"),
                  F.sum("price").alias("cost")))
    fast = priced_visit_counts(visits, prices, ["pet_id"], match)
    assert canonical(fast.collect()) == canonical(plain.collect())


def test_overview_totals_equal_the_materialised_view(spark, small_dir):
    view = overview.pets_overview(spark, small_dir)
    dogs = view.filter(F.col("kind") == "Dog").agg(F.sum("price")).first()[0]
    assert overview.overview_kind_cost(spark, small_dir).first()[0] == dogs
    period = view.filter(F.col("procedure_date").between("2016-06-01", "2016-09-01")).count()
    assert overview.overview_period_count(spark, small_dir).first()[0] == period
    assert spark.table("pets_overview").count() == view.count()


@pytest.mark.parametrize("job", [reports.top_spenders, reports.revenue_rollup, reports.salary_percentile,
                                 reports.frequent_patients, reports.city_visit_costs,
                                 maintenance.apply_contact_updates, maintenance.fill_missing_vets])
def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = canonical(job(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = canonical(job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == seven


def test_ranged_running_total_equals_single_window(spark, monkeypatch):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("w"))
    expected = df.withColumn("before", F.coalesce(F.sum("w").over(
        Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROW_LIMIT", 10)
    got = ordering.exclusive_running_total(df, ["k"], "w", "before", partitions=6)
    assert canonical(got.select("k", "w", "before").collect()) == canonical(expected.collect())


def test_assigned_keys_are_dense_unique_and_ordered(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROW_LIMIT", 10)
    df = spark.range(0, 3000).select(F.concat(F.lit("f"), (F.col("id") % 17).cast("string")).alias("file"),
                                     F.col("id").alias("line"))
    keyed = ordering.assign_keys(df, ["file", "line"], 1000, "key").collect()
    ordered = sorted(keyed, key=lambda r: (r.file, r.line))
    assert [r.key for r in ordered] == list(range(1001, 4001))


def test_percent_rank_with_a_hot_value(spark):
    df = spark.createDataFrame([(i, 5 if i % 3 else i) for i in range(300)], "id long, v long")
    expected = df.withColumn("pr", F.percent_rank().over(Window.orderBy("v")))
    got = ordering.percent_rank(df, "v", "pr")
    assert canonical(got.select("id", "v", "pr").collect()) == canonical(expected.collect())


def test_signup_fill_is_in_range_repeatable_and_near_uniform(spark, small_dir):
    first = {r.pet_id: r.sign_up for r in maintenance.fill_signup_dates(spark, small_dir, seed=11).collect()}
    again = {r.pet_id: r.sign_up for r in maintenance.fill_signup_dates(spark, small_dir, seed=11).collect()}
    other = {r.pet_id: r.sign_up for r in maintenance.fill_signup_dates(spark, small_dir, seed=12).collect()}
    assert first == again and first != other
    import datetime as dt
    lo, hi = dt.date(2012, 1, 1), dt.date(2016, 1, 1)
    assert all(lo <= d <= hi for d in first.values())
    years = [d.year for d in first.values() if d.year < 2016]
    for y in range(2012, 2016):
        assert abs(years.count(y) / len(years) - 0.25) < 0.08


def test_missing_vet_fill_picks_real_vets_and_changes_nothing_else(spark, small_dir, tables):
    original = tables.visit_log
    filled = maintenance.fill_missing_vets(spark, small_dir, seed=3)
    vets = {r.vet_id for r in tables.vet_staff.select("vet_id").collect()}
    changed = filled.exceptAll(original)
    assert filled.filter(F.col("vet_id").isNull()).count() == 0
    assert {r.vet_id for r in changed.select("vet_id").distinct().collect()} <= vets
    assert canonical(changed.drop("vet_id").collect()) == canonical(
        original.filter(F.col("vet_id").isNull()).drop("vet_id").collect())
    again = maintenance.fill_missing_vets(spark, small_dir, seed=3)
    assert canonical(again.collect()) == canonical(filled.collect())


def test_owner_contact_fill(spark, small_dir, tables):
    owners = tables.clinic_owners.collect()
    got = maintenance.fill_owner_contacts(spark, small_dir, seed=5).collect()
    assert len(got) == len(owners)
    for source, filled in zip(owners, got):
        assert source.owner_id == filled.owner_id
        if source.email in (None, ""):
            assert filled.email == f"{source.name}@clinic.example"
        else:
            assert filled.email == source.email
        if source.phone is None:
            text = str(filled.phone)
            digits = "".join(c for c in source.owner_id if c.isdigit())
            assert text.startswith("48") and text[4:-1] == digits and "0" not in text[2:4] + text[-1]
        else:
            assert filled.phone == source.phone


def test_reports_run_on_empty_tables(spark, tmp_path):
    from tests.helpers import write_tables
    folder = write_tables(spark, {}, str(tmp_path))
    for job in (reports.top_spenders, reports.revenue_rollup, reports.oldest_of_kind, reports.payroll_summary,
                overview.overview_kind_cost, reports.salary_percentile):
        job(spark, folder).collect()
    assert reports.oldest_of_kind(spark, folder).first()[0] is None


def test_given_tables_exist(small_dir):
    assert os.path.exists(os.path.join(small_dir, "visit_log.parquet"))


def test_table_sizes_excludes_by_name_and_pattern(spark, small_dir):
    from pawledger.plans import integrity
    got = {r.relation: r for r in integrity.table_sizes(spark, small_dir, exclude=("price_list",),
                                                         exclude_pattern="^contact_").collect()}
    assert set(got) == {"clinic_owners", "patients", "vet_staff", "visit_log", "intake_lines", "total"}
    assert got["total"].rows == sum(r.rows for k, r in got.items() if k != "total")
    assert got["visit_log"].size_rank == 1 and got["total"].size_rank is None


def test_ranged_percent_rank_with_nulls_and_a_hot_value(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROW_LIMIT", 5)
    rows = [(i, None if i % 10 == 0 else (7 if i % 3 == 0 else i)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v long")
    expected = df.withColumn("pr", F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_last())))
    got = ordering.percent_rank(df, "v", "pr")
    assert canonical(got.select("id", "v", "pr").collect()) == canonical(expected.collect())
