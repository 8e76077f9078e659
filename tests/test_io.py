"""Round trips of the text formats, and the versioned store's guarantees.

The text values below are made up for the tests and include tabs, newlines,
carriage returns, backslashes, quotes, parentheses, non-ASCII letters,
trailing spaces, empty strings and NULLs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawledger.plans import io_jobs, loads, maintenance
from pawledger.schema import RAW_SCHEMAS
from pawledger.sources.store import TableStore
from pawledger.sources.tables import read_table
from pawledger.sources.text import csv_fields, csv_is_well_formed, csv_value, parse_record_literal, record_literal
from pawledger.sources.textio import multiset_comparison, same_multiset
from tests.helpers import D, owner, pet, vet, visit, write_tables

AWKWARD = ["tab\there", "new\nline", "cr\rhere", "back\\slash", "back\\tnot a tab", 'quo"te', "(paren)",
           "Zoë Łukasz", "trail  ", "", None, "\\N", "\\.", "a,b", " lead"]


def test_dump_round_trip_is_exact_for_awkward_text(spark, tmp_path):
    owners = [owner(f"{i:04d}", name=t, surname=t, street=t, city=t, email=t) for i, t in enumerate(AWKWARD)]
    owners.append(owners[0])
    staff = [vet(i, surname=t, first=t, midname=t, city=t) for i, t in enumerate(AWKWARD)]
    staff.append((99, None, None, None, None, None, None))
    folder = write_tables(spark, {"clinic_owners": owners, "vet_staff": staff}, str(tmp_path / "in"))
    restored = io_jobs.dump_round_trip_into(spark, folder, str(tmp_path / "dump"))
    assert same_multiset(restored["clinic_owners"], read_table(spark, folder, "clinic_owners"))
    assert same_multiset(restored["vet_staff"], read_table(spark, folder, "vet_staff"))


def test_record_literals_round_trip(spark):
    schema = RAW_SCHEMAS["vet_staff"]["name"].dataType
    rows = [((a, b, c),) for a in AWKWARD[:8] for b, c in [(None, ""), ("x", "y z")]] + [(None,)]
    df = spark.createDataFrame(rows, f"n {schema.simpleString()}")
    back = df.select(parse_record_literal(record_literal(F.col("n"), schema.fieldNames()), schema).alias("n"))
    assert same_multiset(df, back)


def test_csv_line_parsing(spark):
    # Made-up registration lines, some malformed on purpose.
    lines = ['A1,Rex,Dog,M,3,101', '"A,2","Say ""hi""",Cat,,"",', 'A3,Bad"quote,Dog,M,1,1', 'A4,"open,Dog,M,1,1', '']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(csv_is_well_formed(F.col("line")).alias("ok"),
                    F.transform(csv_fields(F.col("line")), csv_value).alias("v")).collect()
    assert got[0].ok and got[0].v == ["A1", "Rex", "Dog", "M", "3", "101"]
    assert got[1].ok and got[1].v == ["A,2", 'Say "hi"', "Cat", None, "", None]
    assert not got[2].ok and not got[3].ok


def test_intake_rejects_bad_files_whole_and_keys_above_maximum(spark):
    header = "PetID,Name,Kind,Gender,Age,OwnerID"
    lines = [("good.csv", 1, header + "\r"), ("good.csv", 2, "X1,Rex,Dog,male, 4 ,101\r"),
             ("good.csv", 3, 'X1,"Bo, Jr",dog,,,"0101"\r'), ("good.csv", 3, 'X1,"Bo, Jr",dog,,,"0101"\r'),
             ("bad.csv", 1, header), ("bad.csv", 2, "X2,Max,Cat,F,2,5"), ("bad.csv", 3, "X3,Tom,Cat,F,eleven,5"),
             ("short.csv", 1, header), ("short.csv", 2, "X4,Tim,Cat,F,2")]
    folder = write_tables(spark, {"intake_lines": lines, "patients": [pet(40), pet(41)]})
    result = loads.intake_load(read_table(spark, folder, "intake_lines"), read_table(spark, folder, "patients"),
                               D(2026, 1, 2))
    got = sorted(tuple(r) for r in result.accepted.collect())
    assert got == [(42, "X1", "Rex", "Dog", "male", 4, "101", D(2026, 1, 2), "good.csv", 2),
                   (43, "X1", "Bo, Jr", "dog", None, None, "0101", D(2026, 1, 2), "good.csv", 3)]
    assert sorted(tuple(r) for r in result.rejected.collect()) == [("bad.csv", 3, "age_not_integer"),
                                                                   ("short.csv", 2, "field_count")]


def test_store_versions_move_together_and_keep_high_water(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    folder = write_tables(spark, {"clinic_owners": [owner("1"), owner("2")],
                                  "patients": [pet(1, owner_id="1"), pet(2, owner_id="2")]})
    owners = loads.owners_load(read_table(spark, folder, "clinic_owners"))
    pets = loads.patients_load(read_table(spark, folder, "patients"), read_table(spark, folder, "clinic_owners"))
    assert owners.commit(store) == 1 and pets.commit(store) == 2
    assert store.tables() == ["owners", "owners_quarantine", "pets", "pets_quarantine"]
    codes = spark.createDataFrame([("1",)], "owner_id string")
    visits = write_tables(spark, {"visit_log": [visit(1, D(2016, 1, 1)), visit(2, D(2016, 1, 1))]})
    store.commit({"history": loads.history_rows(read_table(spark, visits, "visit_log"))})
    maintenance.cascade_delete_into(store, codes)
    assert [r.owner_id for r in store.read("owners").collect()] == ["2"]
    assert [r.pet_id for r in store.read("pets").collect()] == [2]
    assert [r.pet_id for r in store.read("history").collect()] == [2]
    # Intake keys continue above the high-water mark even after the top pet is deleted.
    lines = write_tables(spark, {"intake_lines": [("f.csv", 1, "h"), ("f.csv", 2, "X9,Rex,Dog,M,1,2")]})
    loads.load_intake_into(store, read_table(spark, lines, "intake_lines"), D(2026, 1, 2))
    assert store.high_water("pets") == 3
    store.commit({"pets": store.read("pets").filter(F.col("pet_id") != 3)})
    loads.load_intake_into(store, read_table(spark, lines, "intake_lines"), D(2026, 1, 2))
    assert sorted(r.pet_id for r in store.read("pets").collect()) == [2, 4]


def test_rejected_changes_leave_the_store_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    folder = write_tables(spark, {"clinic_owners": [owner("0101"), owner("101")],
                                  "patients": [pet(1, owner_id="0101")]})
    store.commit({"owners": read_table(spark, folder, "clinic_owners"), "pets": read_table(spark, folder, "patients")})
    before = store.current_version()
    with pytest.raises(ValueError):
        maintenance.cascade_update_into(store)
    assert store.current_version() == before
    # A batch with an unknown pet, a price out of range and a repeated key are all kept out.
    bad = write_tables(spark, {"patients": [pet(1)], "vet_staff": [vet(1), vet(1, surname="Twice")],
                               "visit_log": [visit(108, D(2016, 1, 1), batch_id=5)],
                               "price_list": [(21, "SURGERY", "09", "Big", 1500)]})
    result = loads.visit_batches_load(*[read_table(spark, bad, n) for n in ("visit_log", "patients", "vet_staff")])
    loads.append_batches(store, result)
    assert store.read("history").count() == 0
    assert loads.load_price_list(spark, bad).count() == 0
    assert loads.load_vet_staff(spark, bad).count() == 0


def test_append_batches_twice_appends_nothing_new(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    folder = write_tables(spark, {"patients": [pet(1)], "vet_staff": [vet(1)],
                                  "visit_log": [visit(1, D(2016, 1, 1), batch_id=1), visit(1, D(2016, 1, 1), batch_id=1)]})
    result = loads.visit_batches_load(*[read_table(spark, folder, n) for n in ("visit_log", "patients", "vet_staff")])
    loads.append_batches(store, result)
    loads.append_batches(store, result)
    assert store.read("history").count() == 2
    # Appends add folders; earlier data is never rewritten.
    assert len(store.entries()["history"].paths) == 2


def test_snapshot_restore_reports_equal_tables(spark, small_dir):
    got = io_jobs.snapshot_restore(spark, small_dir).collect()
    assert len(got) == 7 and all(r.equal and r.source_rows == r.restored_rows for r in got)


def test_staff_export_writes_header_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "export")
    io_jobs.export_staff_csv_to(spark, small_dir, path)
    text = spark.read.text(path).collect()
    assert sum(1 for r in text if r.value.startswith("vet_id,")) == 1
    assert len(text) == read_table(spark, small_dir, "vet_staff").count() + 1


def test_staff_export_matches_expected_sql_on_awkward_text(spark, tmp_path):
    from tests.helpers import duck
    staff = [vet(i, surname=t, first=t, midname=t, city=t) for i, t in enumerate(AWKWARD)]
    staff.append((99, None, None, None, None, None, None))
    folder = write_tables(spark, {"vet_staff": staff}, str(tmp_path / "in"))
    got = sorted(r.line for r in io_jobs.export_staff_csv(spark, folder).collect())
    expected = sorted(r[0] for r in duck(folder).execute(io_jobs.EXPORT_STAFF_CSV_SQL).fetchall())
    assert got == expected


def test_a_failed_commit_changes_nothing_and_can_be_retried(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit({"owners": spark.createDataFrame([owner("1")], RAW_SCHEMAS["clinic_owners"])})
    good = spark.createDataFrame([owner("2")], RAW_SCHEMAS["clinic_owners"])
    # A batch whose write fails on the executors (a bad cast under ANSI rules).
    bad = good.withColumn("phone", F.lit("not a number").cast("bigint"))
    with pytest.raises(Exception):
        store.commit(appends={"owners": bad})
    assert store.current_version() == 1
    assert [r.owner_id for r in store.read("owners").collect()] == ["1"]
    assert store.commit(appends={"owners": good}) == 2
    assert sorted(r.owner_id for r in store.read("owners").collect()) == ["1", "2"]


def test_one_file_with_line_breaks_in_values_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    import csv

    from pyspark.sql import types as T

    from pawledger.sources.csv_io import read_multiline
    # Made-up texts, some far longer than a split of the file.
    texts = ["plain", "two\nlines", 'a "quoted"\n\nword', "\n", 'x,"\n",y', "1,fake,row\n2,fake,row\n" * 40, "ends with\r\nboth", ""]
    rows = [(i, texts[i % len(texts)], f"n{i}") for i in range(400)]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n").writerows([("id", "a\nheader", "name"), *rows])
        file.write("\n  \r\n\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("name", T.StringType())])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(str(tmp_path / "in.csv")).rdd.getNumPartitions() > 50
        got = read_multiline(spark, str(tmp_path / "in.csv"), schema)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got.collect()) == rows


def test_a_value_that_is_never_closed_fails_the_load(spark, tmp_path):
    from pyspark.sql import types as T

    from pawledger.sources.csv_io import read_multiline
    (tmp_path / "in.csv").write_text('id,text\n1,"open\n2,b\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    with pytest.raises(Exception, match="not closed"):
        read_multiline(spark, str(tmp_path / "in.csv"), schema).collect()


def test_views_show_the_current_version_of_their_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit({"owners": spark.createDataFrame([owner("1")], RAW_SCHEMAS["clinic_owners"])})
    codes = store.create_view("owner_codes", "SELECT owner_id FROM {owners}")
    store.create_view("owner_total", "SELECT count(*) AS n FROM {owner_codes}")
    assert codes.count() == 1
    more = spark.createDataFrame([owner("2")], RAW_SCHEMAS["clinic_owners"])
    TableStore(spark, str(tmp_path / "store")).commit(appends={"owners": more})
    assert spark.table("owner_total").first().n == 2
    store.commit({"owners": more})
    assert [r.owner_id for r in spark.table("owner_codes").collect()] == ["2"]
    for name, query in (("owner_codes", "SELECT 1 FROM {owners}"), ("lost", "SELECT * FROM {nothing}"), ("owners", "SELECT * FROM {owners}")):
        with pytest.raises(ValueError):
            store.create_view(name, query)
    with pytest.raises(ValueError):
        store.commit(drop=("owners",))


def test_copies_differ_by_repeats_and_by_the_place_of_a_null(spark):
    schema = "a string, b string, s struct<x: string, y: string>"
    rows = [("1", None, ("2", None)), ("1", None, ("2", None)), ("3", "4", None)]

    def same(other):
        return multiset_comparison(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).first().same_rows

    assert same(rows[::-1])
    assert not same([rows[0], rows[2], rows[2]])
    assert not same([(None, "1", ("2", None)), *rows[1:]])
    assert not same([("1", None, (None, "2")), *rows[1:]])
    assert not same([*rows[:2], ("3", "4", (None, None))])
    assert not same([])
