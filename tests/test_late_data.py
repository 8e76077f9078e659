"""Late and long input: rows after a batch was accepted, restarts, long CSV fields, keys of later loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pawledger.plans import loads, overview, reports
from pawledger.sources import text
from pawledger.sources.store import TableStore
from pawledger.streaming.common import run_available
from pawledger.streaming.visits import VisitIngest, visit_stream_ingest
from tests.helpers import TS, D, owner, pet, price, vet, visit, write_tables
from tests.test_streaming import arrive


def history_ids(job):
    return sorted((r["batch_id"], r["pet_id"]) for r in job.history().collect())


def test_late_rows_join_or_withdraw_their_batch(spark, tmp_path):
    t0, day = TS(2016, 1, 1, 9), dt.timedelta(days=1)
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    parents = write_tables(spark, {"patients": [pet(1), pet(2)], "vet_staff": [vet(1)]})
    job = VisitIngest(spark, str(tmp_path / "ingest"), spark.read.parquet(f"{parents}/patients.parquet"),
                      spark.read.parquet(f"{parents}/vet_staff.parquet"))
    steps = [
        ([visit(1, D(2016, 1, 1), batch_id=1, loaded_at=t0), visit(1, D(2016, 1, 2), batch_id=2, loaded_at=t0 + day)], [(1, 1)]),
        ([visit(2, D(2016, 1, 1), batch_id=1, loaded_at=t0 + 9 * day)], [(1, 1), (1, 2), (2, 1)]),
        ([visit(108, D(2016, 1, 1), batch_id=1, loaded_at=t0)], [(2, 1)]),
    ]
    for number, (rows, expected) in enumerate(steps):
        arrive(str(arrivals), f"{number}.parquet", "visit_log", rows, number)
        run_available(job.start(str(arrivals)))
        assert history_ids(job) == expected
    job.finish()
    arrive(str(arrivals), "9.parquet", "visit_log", [visit(2, D(2016, 1, 3), batch_id=3, loaded_at=t0)], 9)
    run_available(job.start(str(arrivals)))
    assert history_ids(job) == [(2, 1), (3, 2)]
    job.finish()
    assert history_ids(job) == [(2, 1), (3, 2)]
    assert [r["batch_id"] for r in job.rejected().collect()] == [1]


def test_ingest_resumes_from_a_named_folder(spark, tmp_path):
    data = write_tables(spark, {"patients": [pet(1)], "vet_staff": [vet(1)]})
    arrive(data, "visit_log_1.parquet", "visit_log", [visit(1, D(2016, 1, 1), batch_id=1)], 1)
    for _ in range(2):
        assert visit_stream_ingest(spark, data, str(tmp_path / "ingest")).count() == 1
    assert len(list((tmp_path / "ingest" / "staging").glob("epoch=*"))) == 1


@pytest.mark.parametrize(("line", "fields"), [
    (",Rex,Dog,M,3,101", ["", "Rex", "Dog", "M", "3", "101"]),
    (",X,Rex,Dog,M,3,101", ["", "X", "Rex", "Dog", "M", "3", "101"]),
    ("a,,", ["a", "", ""]), ("", [""]), ('"a', None), ('"a"b', None),
    ('"' + "x" * 200_000 + '",b', ['"' + "x" * 200_000 + '"', "b"]),
    ("y" * 200_000, ["y" * 200_000]),
    ('a,"' + '""' * 100_000 + '"', ["a", '"' + '""' * 100_000 + '"']),
    ("," * 50_000, [""] * 50_001),
])
def test_csv_lines_of_any_length(spark, line, fields):
    table = spark.createDataFrame([(line,)], "line string")
    found = table.select(F.when(text.csv_is_well_formed(F.col("line")), text.csv_fields(F.col("line")))).first()[0]
    assert found == fields


def test_long_record_fields_read_back(spark):
    value = 'a"b\\,(' * 30_000
    table = spark.createDataFrame([((value, None, ""),)], "r struct<a: string, b: string, c: string>")
    kind = table.schema["r"].dataType
    literal = text.record_literal(F.col("r"), ["a", "b", "c"])
    assert tuple(table.select(text.parse_record_literal(literal, kind)).first()[0]) == (value, None, "")


def test_two_committed_intake_loads_share_no_key(spark, tmp_path):
    store, seen = TableStore(spark, str(tmp_path / "store")), []
    patients = spark.createDataFrame([(5,)], "pet_id long")
    for name in ("a.csv", "b.csv"):
        lines = spark.createDataFrame([(name, 1, "h"), (name, 2, "X1,Rex,Dog,M,3,101"), (name, 3, "X2,Rex,Dog,M,3,101")],
                                      "file_name string, line_no int, line string")
        loads.intake_load(lines, patients, key_floor=store.high_water("pets_intake")).commit(store)
        seen += [r["pet_id"] for r in store.read("pets_intake").collect()]
    assert sorted(seen) == [6, 7, 8, 9]


def test_mean_pay_is_rounded_once(spark):
    pay = spark.range(200_000).select(F.when(F.col("id") == 0, F.lit("1000.4")).otherwise(F.lit("1000.5")).cast("decimal(13,1)").alias("pay"))
    assert pay.agg(reports.rounded_mean(F.col("pay"))).first()[0] == 1000
    assert pay.agg(reports.rounded_mean(-F.col("pay"))).first()[0] == -1000
    assert pay.filter("id > 0").agg(reports.rounded_mean(F.col("pay"))).first()[0] == 1001
    assert pay.limit(0).agg(reports.rounded_mean(F.col("pay"))).first()[0] is None


def test_overview_sees_files_that_arrive_later(spark):
    data = write_tables(spark, {"patients": [pet(1, age=4)], "clinic_owners": [owner("1")], "vet_staff": [vet(1)],
                                "price_list": [price(1, "CONSULTATION", "01", "Check", 60)], "visit_log": [visit(1, D(2016, 1, 1))]})
    overview.pets_overview(spark, data)
    before = spark.table(overview.VIEW_NAME).count()
    log = spark.read.parquet(f"{data}/visit_log.parquet")
    spark.createDataFrame(log.collect(), log.schema).write.mode("append").parquet(f"{data}/visit_log.parquet")
    assert before > 0 and spark.table(overview.VIEW_NAME).count() == 2 * before
