"""Updates, deletes, registrations, dumps and backups over several stored tables. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pawledger.operators.maintain import WriteRejected
from pawledger.operators.references import cascade_delete
from pawledger.plans import changes, io_jobs, registrations, writes
from pawledger.schema import CLINIC_TABLES, RAW_SCHEMAS
from pawledger.sources.dump import read_database, write_database
from pawledger.sources.store import TableStore
from tests.helpers import TS, D, canonical, change, owner, pet, price, vet, visit, write_tables


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    """A rebuilt clinic for tests that leave it as it is."""
    folder = write_tables(spark, {
        "clinic_owners": [owner("7", city="Troy"), owner("8", surname="Kowal"), owner("9", surname="Nowak")],
        "patients": [pet(1, "7"), pet(2, "8", age=19), pet(3, None)],
        "vet_staff": [vet(1), vet(2, surname="Nowak", city="Troy")],
        "visit_log": [visit(1, D(2016, 1, 1), vet_id=2), visit(1, D(2016, 1, 2)), visit(2, D(2016, 1, 3), vet_id=2),
                      visit(2, D(2016, 1, 4)), visit(None, D(2016, 1, 5)), visit(3, None, vet_id=None)]})
    return changes.rebuilt_store(spark, folder, str(tmp_path_factory.mktemp("clinic")))


@pytest.fixture
def store(spark, rebuilt, tmp_path):
    """A copy of it for tests that change it."""
    copy = TableStore(spark, str(tmp_path / "store"))
    copy.commit({name: rebuilt.read(name) for name in ("owners", "vets", "pets", "history")})
    return copy


def rows(store, table, *columns):
    return canonical(store.read(table).select(*columns).collect())


def test_changed_keys_reach_the_rows_that_refer_to_them(store):
    # The keys 1 and 2 change places: every visit moves once.
    done = writes.update_rows_of(store, "vets", {"vet_id": F.lit(3).cast("long") - F.col("vet_id")})
    assert (done.matched_rows, done.broken_rule, done.changed_rows, done.carried_rows) == (2, None, 2, 6)
    assert rows(store, "history", "vet_id") == canonical([(1,), (1,), (2,), (2,), (2,), (2,)])
    done = writes.update_rows_of(store, "owners", {"owner_id": F.concat(F.lit("N"), "owner_id")},
                                 F.col("owner_id") == "7", D(2026, 1, 2))
    assert (done.changed_rows, done.carried_rows) == (1, 1)
    assert rows(store, "pets", "pet_id", "owner_id") == canonical([(1, "N7"), (2, "8"), (3, None)])
    assert rows(store, "owners", "owner_id", "data_last_updated") == canonical(
        [("N7", TS(2026, 1, 2)), ("8", TS(2020, 1, 1)), ("9", TS(2020, 1, 1))])


@pytest.mark.parametrize("table,column,value,where,rule", [
    ("owners", "city", "repeat('x', 33)", "owner_id = '8'", "width"),
    ("owners", "city", "cast(null as string)", "owner_id = '8'", "not_null"),
    ("pets", "age", "age + 1", "true", "range"),
    ("pets", "pet_id", "3L", "pet_id = 1", "key"),
    ("pets", "pet_id", "cast(null as long)", "pet_id = 1", "key"),
    ("vets", "vet_id", "5L", "true", "key"),
    ("pets", "owner_id", "'77'", "pet_id = 3", "reference"),
])
def test_refused_updates_change_nothing(rebuilt, table, column, value, where, rule):
    version = rebuilt.current_version()
    done = writes.update_rows_of(rebuilt, table, {column: F.expr(value)}, F.expr(where))
    assert (done.broken_rule, done.changed_rows, done.carried_rows) == (rule, 0, 0)
    assert rebuilt.current_version() == version


def test_refused_owner_update_raises(rebuilt):
    with pytest.raises(WriteRejected):
        writes.update_owners(rebuilt, {"email": F.lit("x" * 40)})


def test_a_row_reached_in_two_ways_goes_once(store):
    counts = cascade_delete(store, {"owners": F.col("city") == "Troy", "vets": F.col("address.city") == "Troy"},
                            ["owners", "vets", "pets", "history"])
    assert canonical(counts.collect()) == canonical(
        [("owners", 1, 2), ("vets", 1, 1), ("pets", 1, 2), ("history", 3, 3)])
    assert rows(store, "history", "pet_id", "vet_id") == canonical([(2, 1), (None, 1), (3, 1)])
    assert rows(store, "pets", "pet_id") == canonical([(2,), (3,)])


HEADER = "PetID,Name,Kind,Gender,Age,OwnerID"


def test_loads_continue_the_keys_and_register_nobody_twice(spark, tmp_path):
    first = [("in/2/a.csv", 1, HEADER), ("in/2/a.csv", 2, "A-1,Rex,Dog,male,3,7"), ("in/2/a.csv", 3, "A-2,Tom,Cat,M,x,7"),
             ("in/10/z.csv", 1, HEADER), ("in/10/z.csv", 2, "A-1,Max,Dog,M,,"), ("in/10/z.csv", 3, ",Nil,Dog,M,1,7"),
             ("in/10/z.csv", 4, "A-3,Old,Dog,M,20,7"), ("in/10/z.csv", 5, "A-4,Lone,Dog,M,1,99")]
    known = {"clinic_owners": [owner("7")], "patients": [pet(40, "7")]}
    data = write_tables(spark, {**known, "intake_lines": first})
    folder = str(tmp_path / "store")
    (row,) = registrations.register_patients(spark, data, D(2026, 1, 2), folder).collect()
    # Folder in/10 comes before in/2 as text.
    assert tuple(row) == (41, "A-1", "Max", "Dog", "M", None, None, D(2026, 1, 2), "in/10/z.csv", 2)
    store = TableStore(spark, folder)
    refused = {(r.file_name, r.line_no): r.rule for r in store.read("registrations_refused").collect()}
    assert refused == {("in/2/a.csv", 2): "key_exists:pet_code", ("in/2/a.csv", 3): "age_not_integer",
                       ("in/10/z.csv", 3): "not_null:pet_code", ("in/10/z.csv", 4): "range:age",
                       ("in/10/z.csv", 5): "foreign_key:owner_id"}
    assert registrations.register_patients(spark, data, D(2027, 1, 1), folder).count() == 1

    # A load that fails after reserving its keys leaves a gap.
    assert store.reserve_keys("pets", 10) == 41
    more = [*first, ("in/3/b.csv", 1, HEADER), ("in/3/b.csv", 2, "B-1,Ada,Cat,female,2,7"), ("in/3/b.csv", 3, "A-1,Rex,Dog,M,3,7")]
    data = write_tables(spark, {**known, "intake_lines": more})
    found = {r.pet_code: (r.pet_id, r.gender) for r in registrations.register_patients(spark, data, None, folder).collect()}
    assert found == {"A-1": (41, "M"), "B-1": (52, "F")}
    assert rows(store, "pets", "pet_id") == canonical([(40,), (41,), (52,)])


def test_registering_from_no_lines(spark, tmp_path):
    data = write_tables(spark, {"patients": [pet(40, None)]})
    assert registrations.register_patients(spark, data, folder=str(tmp_path)).count() == 0


# Made-up notes that look like parts of a dump or hold its separators.
ODD_NOTES = ["\\.", "COPY patients (pet_id) FROM stdin;", "-- note", "", None, " a\tb\\n\nc\r ", "\\N", "zażółć"]


def test_one_text_restores_every_table_across_splits(spark, tmp_path):
    lines = [("f", i, note) for i, note in enumerate(ODD_NOTES * 40) if note is not None]
    data = write_tables(spark, {
        "visit_log": [visit(i, None, note=note) for i, note in enumerate(ODD_NOTES)], "intake_lines": lines,
        "vet_staff": [vet(1), vet(2, surname='O"N, (x)\\')], "price_list": [price(1, "A", "010", None, None)]})
    tables = {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data}/{name}.parquet") for name in CLINIC_TABLES}
    write_database(tables, f"{tmp_path}/dump")
    # One file, with a second block of a table and text between the blocks, read in many splits.
    parts = sorted(p for p in os.listdir(f"{tmp_path}/dump") if p.startswith("part-"))
    text = "".join(open(f"{tmp_path}/dump/{p}", encoding="utf-8", newline="").read() for p in parts)
    extra = "\nSET x = 1;\nCOPY public.price_list (price, procedure_id) FROM stdin;\n"
    os.mkdir(f"{tmp_path}/one")
    with open(f"{tmp_path}/one/dump.sql", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        restored = read_database(spark, f"{tmp_path}/one", RAW_SCHEMAS, f"{tmp_path}/lines")
        assert spark.read.text(f"{tmp_path}/one").rdd.getNumPartitions() > 5
        for name in CLINIC_TABLES:
            assert restored[name].schema == RAW_SCHEMAS[name]
            assert canonical(restored[name].collect()) == canonical(tables[name].collect())
        with open(f"{tmp_path}/one/dump.sql", "a", encoding="utf-8") as file:
            file.write(extra + "5\n")
        with pytest.raises(ValueError, match="inside the rows of price_list"):
            read_database(spark, f"{tmp_path}/one", RAW_SCHEMAS, f"{tmp_path}/lines2")
        with open(f"{tmp_path}/one/dump.sql", "a", encoding="utf-8") as file:
            file.write("\\.\n")
        target = TableStore(spark, f"{tmp_path}/store")
        with pytest.raises(Exception):
            target.commit(read_database(spark, f"{tmp_path}/one", RAW_SCHEMAS, f"{tmp_path}/lines3"))
        assert target.tables() == []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_second_backup_copies_only_what_changed(spark, tmp_path):
    data = write_tables(spark, {"clinic_owners": [owner("7"), owner("8", surname="Kowal")],
                                "patients": [pet(1, "7")] * 2,
                                "contact_updates": [change(1, "7", TS(2022, 1, 1), city="Troy")]})
    report = io_jobs.incremental_backup(spark, data, D(2026, 1, 2), str(tmp_path)).collect()
    assert {r.table_name for r in report if r.backup_no == 2 and r.copied} == {"clinic_owners"}
    assert all(r.copied for r in report if r.backup_no == 1) and len(report) == 2 * len(CLINIC_TABLES)
    cities = [rows(TableStore(spark, f"{tmp_path}/restored-{i}"), "clinic_owners", "city") for i in (1, 2)]
    assert cities == [canonical([("Southfield",)] * 2), canonical([("Southfield",), ("Troy",)])]
    first, second = (TableStore(spark, f"{tmp_path}/backups").entries(version) for version in (1, 2))
    assert {name for name in first if first[name].paths != second[name].paths} == {"clinic_owners"}
