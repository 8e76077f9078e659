"""The guarded write path: defaults, write-time rules, and whole-batch rejection.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawledger.operators.maintain import (WriteRejected, id_series, retype_column, retype_offenders, update_rows,
                                          with_defaults)
from pawledger.plans import writes
from pawledger.schema import RAW_SCHEMAS, VETS_SCHEMA
from pawledger.sources.csv_io import load_delimited
from pawledger.sources.store import TableStore
from tests.helpers import TS, D, owner, pet, price, vet


@pytest.fixture
def store(spark, tmp_path):
    s = TableStore(spark, str(tmp_path / "store"))
    writes.insert_owners(s, spark.createDataFrame([owner("5447"), owner("1313", surname="Kowal")],
                                                  RAW_SCHEMAS["clinic_owners"]), D(2020, 5, 5))
    vets = spark.createDataFrame([vet(1), vet(2, surname="Nowak")], RAW_SCHEMAS["vet_staff"])
    writes.insert_vets(s, vets.select(*[F.col(f.name).cast(f.dataType) for f in VETS_SCHEMA.fields]))
    writes.insert_pets(s, spark.createDataFrame([pet(1, owner_id="5447"), pet(2, owner_id="1313")],
                                                RAW_SCHEMAS["patients"]), D(2020, 5, 6))
    return s


def test_inserts_apply_write_time_rules(spark, store):
    owners = store.read("owners").collect()
    assert {o.data_last_updated for o in owners} == {TS(2020, 5, 5)}
    assert store.read("owner_notices").count() == 4
    assert {p.sign_up for p in store.read("pets").collect()} == {D(2020, 5, 6)}
    visits = spark.createDataFrame([(1, D(2016, 7, 4), "X", "01", None)],
                                   "pet_id bigint, procedure_date date, procedure_type string, "
                                   "procedure_subcode string, vet_id bigint")
    writes.insert_visits(store, visits)
    (row,) = store.read("history").collect()
    assert (row.vet_id, row.quarter) == (1, 3)


@pytest.mark.parametrize("kind", ["unknown_parent", "price_out_of_range", "duplicate_key"])
def test_rejected_writes_change_nothing(spark, store, kind):
    before = store.current_version()
    with pytest.raises(WriteRejected) as rejected:
        if kind == "unknown_parent":
            writes.insert_pets(store, spark.createDataFrame([pet(108, owner_id="9999")], RAW_SCHEMAS["patients"]))
        elif kind == "price_out_of_range":
            writes.insert_procedures(store, spark.createDataFrame([price(21, "SURGERY", "09", "Big", 1500)],
                                                                  RAW_SCHEMAS["price_list"]))
        else:
            vets = spark.createDataFrame([vet(2, surname="Again")], RAW_SCHEMAS["vet_staff"])
            writes.insert_vets(store, vets.select(*[F.col(f.name).cast(f.dataType) for f in VETS_SCHEMA.fields]))
    assert store.current_version() == before
    assert rejected.value.violations


def test_update_restamps_only_matching_rows_and_null_predicate_matches_nothing(spark, store):
    writes.update_owners(store, {"email": F.lit("x@y.test")}, F.col("email") == F.lit(None), D(2021, 1, 1))
    assert {o.data_last_updated for o in store.read("owners").collect()} == {TS(2020, 5, 5)}
    writes.update_owners(store, {"city": F.lit("Troy")}, F.col("owner_id") == "1313", D(2021, 1, 1))
    got = {o.owner_id: (o.city, o.data_last_updated) for o in store.read("owners").collect()}
    assert got == {"5447": ("Southfield", TS(2020, 5, 5)), "1313": ("Troy", TS(2021, 1, 1))}


def test_update_reads_the_old_row(spark):
    df = spark.createDataFrame([("male",), ("female",), ("K",)], "gender string")
    out = update_rows(df, {"gender": F.lit("M")}, F.col("gender").like("m%"))
    out = update_rows(out, {"gender": F.lit("F")}, F.col("gender").like("f%"))
    assert sorted(r.gender for r in out.collect()) == ["F", "K", "M"]


def test_defaults_fill_only_missing_columns(spark):
    schema = RAW_SCHEMAS["clinic_owners"]
    batch = spark.createDataFrame([("1", None)], "owner_id string, email string")
    (row,) = with_defaults(batch, schema, {"state": F.lit("MI")}).collect()
    assert (row.state, row.email, row.city) == ("MI", None, None)


def test_retype_lists_offenders_and_fails_on_them(spark):
    df = spark.createDataFrame([(" 12 ",), ("ZZ-17",), (None,)], "code string")
    assert [r.code for r in retype_offenders(df, "code", "int", F.trim("code")).collect()] == ["ZZ-17"]
    with pytest.raises(Exception):
        retype_column(df, "code", "int", F.trim("code")).collect()
    assert sorted(r.code for r in retype_column(df.filter(F.col("code") != "ZZ-17"), "code", "int",
                                                F.trim("code")).collect()) == [12]


def test_id_series(spark):
    assert [r.id for r in id_series(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]


def test_csv_load_keeps_codes_and_empty_strings(spark, tmp_path):
    # A made-up raw price file: subcodes are text, a quoted empty description stays empty.
    path = tmp_path / "prices.csv"
    path.write_text('type,subcode,description,price\nSURGERY,01,"",100\nSURGERY,010,,5\n')
    schema = RAW_SCHEMAS["price_list"]
    fields = [f for f in schema.fields if f.name != "procedure_id"]
    from pyspark.sql import types as T
    df = load_delimited(spark, str(path), T.StructType(fields), str(tmp_path / "out"))
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("SURGERY", "01", "", 100), ("SURGERY", "010", None, 5)]
    bad = tmp_path / "bad.csv"
    bad.write_text("type,subcode,description,price\nSURGERY,01,x,lots\n")
    with pytest.raises(Exception):
        load_delimited(spark, str(bad), T.StructType(fields), str(tmp_path / "out2"))


def test_recall_table_keeps_its_due_dates(spark, store, tmp_path):
    from tests.helpers import visit, write_tables
    from pawledger.sources.tables import read_table
    folder = write_tables(spark, {"price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10)],
                                  "patients": [pet(1, kind="Dog")],
                                  "visit_log": [visit(1, D(2016, 2, 29), "VACCINATIONS", "03")]})
    writes.store_recall_table(store, *[read_table(spark, folder, n) for n in ("visit_log", "patients", "price_list")])
    batch = spark.createDataFrame([(1, D(2019, 3, 1), "Dog", D(2000, 1, 1))],
                                  "pet_id bigint, procedure_date date, kind string, next_visit date")
    writes.insert_recall(store, batch)
    assert sorted(r.next_visit for r in store.read("recall").collect()) == [D(2017, 2, 28), D(2020, 3, 1)]



def test_recall_due_date_follows_updates(spark, store, tmp_path):
    batch = spark.createDataFrame([(1, D(2019, 3, 1), "Dog", None)],
                                  "pet_id bigint, procedure_date date, kind string, next_visit date")
    store.commit({"recall": batch.select("pet_id", "procedure_date", "kind", "next_visit")})
    writes.update_recall(store, {"procedure_date": F.lit(D(2020, 2, 29))}, F.col("pet_id") == 1)
    (row,) = store.read("recall").collect()
    assert (row.procedure_date, row.next_visit) == (D(2020, 2, 29), D(2021, 2, 28))


def test_contact_merge_into_store_is_idempotent(spark, tmp_path):
    from pawledger.plans import maintenance
    from tests.helpers import change
    s = TableStore(spark, str(tmp_path / "contacts"))
    s.commit({"owners": spark.createDataFrame([owner("1"), owner("2")], RAW_SCHEMAS["clinic_owners"])})
    feed = spark.createDataFrame([change(1, "1", TS(2022, 1, 1), email="new@x.test"),
                                  change(2, "2", TS(2022, 1, 1), op="delete"),
                                  change(3, "7", TS(2022, 1, 2), city="Nowhere")], RAW_SCHEMAS["contact_updates"])
    maintenance.apply_contact_updates_into(s, feed, D(2026, 1, 2))
    first = sorted(tuple(r) for r in s.read("owners").collect())
    assert [r.reason for r in s.read("owners_ignored_changes").collect()] == ["unknown owner"]
    maintenance.apply_contact_updates_into(s, feed, D(2026, 1, 2))
    assert sorted(tuple(r) for r in s.read("owners").collect()) == first
    assert [r[0] for r in first] == ["1"]


def test_owner_code_cascade_rewrites_owners_and_pets_together(spark, tmp_path):
    from pawledger.plans import maintenance
    s = TableStore(spark, str(tmp_path / "codes"))
    s.commit({"owners": spark.createDataFrame([owner("00001013"), owner("77")], RAW_SCHEMAS["clinic_owners"]),
              "pets": spark.createDataFrame([pet(1, owner_id="00001013"), pet(2, owner_id=None)],
                                            RAW_SCHEMAS["patients"])})
    maintenance.cascade_update_into(s)
    assert sorted(r.owner_id for r in s.read("owners").collect()) == ["1013", "77"]
    assert sorted((r.pet_id, r.owner_id) for r in s.read("pets").collect()) == [(1, "1013"), (2, None)]
