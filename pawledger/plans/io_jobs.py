"""Export, dump-and-restore and backup jobs.

Work folders come from the cluster's shared checkpoint folder (see
``pawledger.session``); each run takes a fresh folder and never removes
anything it did not make.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.plans.loads import LOAD_OWNERS_SQL
from pawledger.plans.maintenance import apply_contact_updates
from pawledger.schema import CLINIC_TABLES, RAW_SCHEMAS
from pawledger.session import new_work_dir
from pawledger.sources.dump import read_database, write_database
from pawledger.sources.store import TableStore
from pawledger.sources.tables import ClinicTables
from pawledger.operators.checks import union_all
from pawledger.sources.textio import (csv_lines, dump_lines, multiset_comparison, read_dump, same_multiset,
                                      same_schema, write_lines)

# Header of the staff export, as the clinic's file has it.
STAFF_CSV_HEADER = ["vet_id", "name", "address", "vet_specialisation", "salary_fixed", "overhours_rate", "overhours"]


def export_staff_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table as CSV lines: unquoted header, quoted values, structs as record literals."""
    return csv_lines(ClinicTables(spark, data_dir).vet_staff, STAFF_CSV_HEADER)


def export_staff_csv_to(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the staff export as a text file set with the header once, in its first part file."""
    write_lines(export_staff_csv(spark, data_dir), path)


def dump_and_restore(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write ``df`` as a dump block under ``path`` and load it back under ``schema``."""
    write_lines(dump_lines(df), path)
    return read_dump(df.sparkSession, path, schema)


def dump_round_trip_into(spark: SparkSession, data_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """Dump owners and staff to text blocks under ``work_dir``, restore both, and
    raise if either restored table differs from its source as a multiset."""
    t = ClinicTables(spark, data_dir)

    def round_trip(name):
        source = t.table(name)
        back = dump_and_restore(source, RAW_SCHEMAS[name], f"{work_dir}/{name}")
        if not same_multiset(source, back):
            raise AssertionError(f"dump round trip of {name} is not exact")
        return name, back

    # The two tables are independent Spark jobs, run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        return dict(pool.map(round_trip, ("clinic_owners", "vet_staff")))


def dump_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner rows after a dump to tab-separated text and a restore; the staff round
    trip is verified too. Runs in a fresh folder under the shared checkpoint folder."""
    return dump_round_trip_into(spark, data_dir, new_work_dir(spark, "dump"))["clinic_owners"]


def snapshot_tables(spark: SparkSession, data_dir: str, snapshot_root: str) -> int:
    """Back up all clinic tables as one store version; the manifest is written last."""
    t = ClinicTables(spark, data_dir)
    return TableStore(spark, snapshot_root).commit({name: t.table(name) for name in CLINIC_TABLES})


def restore_snapshot(spark: SparkSession, snapshot_root: str, target_root: str) -> TableStore:
    """Copy every table named by a snapshot's manifest into a store under a new name."""
    target = TableStore(spark, target_root)
    target.commit(TableStore(spark, snapshot_root).read_all())
    return target


def verify_restore(spark: SparkSession, data_dir: str, restored: TableStore) -> DataFrame:
    """Per table: source rows, restored rows and whether both are the same multiset with the same schema."""
    t = ClinicTables(spark, data_dir)
    return compare_tables({name: t.table(name) for name in CLINIC_TABLES}, restored.read_all())


def compare_tables(sources: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """Rows of each source and of its copy, and whether both are the same multiset with the same schema.

    Each copy is read once and summed up where it is read, and all comparisons
    form one job whose stages run side by side.
    """
    frames = []
    for name, source in sources.items():
        copy = copies[name]
        if same_schema(source, copy):
            compared = multiset_comparison(source, copy)
        else:
            compared = source.agg(F.count(F.lit(1)).alias("left_rows")).crossJoin(
                copy.agg(F.count(F.lit(1)).alias("right_rows"))).withColumn("same_rows", F.lit(False))
        frames.append(compared.select(F.lit(name).alias("table_name"), F.col("left_rows").alias("source_rows"),
                                      F.col("right_rows").alias("restored_rows"), F.col("same_rows").alias("equal")))
    return union_all(frames)


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all clinic tables, restore the set under a new name and verify each table."""
    work = new_work_dir(spark, "snapshot")
    snapshot_tables(spark, data_dir, f"{work}/backup")
    restored = restore_snapshot(spark, f"{work}/backup", f"{work}/restored")
    return verify_restore(spark, data_dir, restored).orderBy(F.col("table_name"))


def restore_clinic_dump(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all clinic tables as one dump text, restore them from it into a store, and return the restored visits.

    Nothing is stored if a row does not fit its table, and a restored table that
    differs from its source raises.
    """
    folder = folder or new_work_dir(spark, "dump")
    t = ClinicTables(spark, data_dir)
    write_database({name: t.table(name) for name in CLINIC_TABLES}, f"{folder}/dump")
    restored = TableStore(spark, f"{folder}/restored")
    restored.commit(read_database(spark, f"{folder}/dump", RAW_SCHEMAS, f"{folder}/lines"))
    different = verify_restore(spark, data_dir, restored).filter("NOT equal").collect()
    if different:
        raise AssertionError(f"restored tables differ: {different}")
    return restored.read("visit_log")


def back_up(backups: TableStore, tables: dict[str, DataFrame]) -> dict[str, bool]:
    """Back up ``tables`` as the next version of a store; tell for each table whether it was copied.

    A table whose rows are those of the previous backup shares its folders. Every
    version stays readable, and a later one changes nothing in it.
    """
    before = backups.read_all()
    known = {name: df for name, df in tables.items() if name in before}
    same = {r.table_name for r in compare_tables(known, before).filter("equal").collect()} if known else set()
    backups.commit({name: df for name, df in tables.items() if name not in same})
    return {name: name not in same for name in tables}


def incremental_backup(spark: SparkSession, data_dir: str, as_of: date | None = None,
                       folder: str | None = None) -> DataFrame:
    """Back up the clinic before and after its contact changes, copying only changed tables, and restore both.

    Each restored database is compared with the tables it was taken from.
    """
    folder = folder or new_work_dir(spark, "backups")
    t = ClinicTables(spark, data_dir)
    changed = TableStore(spark, f"{folder}/changed")
    changed.commit({"clinic_owners": apply_contact_updates(spark, data_dir, as_of)})
    before = {name: t.table(name) for name in CLINIC_TABLES}
    states = [before, before | {"clinic_owners": changed.read("clinic_owners")}]
    backups = TableStore(spark, f"{folder}/backups")
    copied = [back_up(backups, state) for state in states]
    latest, report = backups.current_version(), []
    for number, state in enumerate(states, 1):
        restored = TableStore(spark, f"{folder}/restored-{number}")
        restored.commit(backups.read_all(latest - len(states) + number))
        for row in compare_tables(state, restored.read_all()).collect():
            if not row.equal:
                raise AssertionError(f"backup {number} of {row.table_name} is not exact")
            report.append((number, row.table_name, copied[number - 1][row.table_name], row.restored_rows))
    return spark.createDataFrame(report, "backup_no int, table_name string, copied boolean, restored_rows long")


# What the round trip and the restore return when they are exact.
RESTORE_CLINIC_DUMP_SQL = "SELECT * FROM visit_log"
DUMP_ROUND_TRIP_SQL = "SELECT * FROM clinic_owners"

SNAPSHOT_RESTORE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS restored_rows, "
    f"true AS equal FROM {name}" for name in CLINIC_TABLES)


# The second backup copies the owners; they have changed unless no owner row was ever in need of cleaning or changing.
INCREMENTAL_BACKUP_SQL = f"""
WITH o AS ({LOAD_OWNERS_SQL}),
n AS ({" UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS n FROM {n}" for n in CLINIC_TABLES)})
SELECT 1 AS backup_no, table_name, true AS copied, n::BIGINT AS restored_rows FROM n
UNION ALL
SELECT 2, table_name, table_name = 'clinic_owners', CASE WHEN table_name = 'clinic_owners'
       THEN (SELECT count(*) FROM o WHERE owner_id NOT IN (SELECT owner_id FROM contact_updates WHERE op = 'delete'))
       ELSE n END::BIGINT FROM n
"""


def _staff_csv_sql() -> str:
    """The staff export's lines in DuckDB SQL: quoted values, structs as record literals."""
    def quote(expr):
        return f"""CASE WHEN {expr} IS NULL THEN '' ELSE '"' || replace({expr}, '"', '""') || '"' END"""

    def record_field(expr):
        return (f"""CASE WHEN {expr} IS NULL THEN '' WHEN {expr} = '' OR regexp_matches({expr}, '[\\s,"()\\\\]') """
                f"""THEN '"' || replace(replace({expr}, '\\', '\\\\'), '"', '""') || '"' ELSE {expr} END""")

    values = []
    for field in RAW_SCHEMAS["vet_staff"].fields:
        if isinstance(field.dataType, T.StructType):
            parts = " || ',' || ".join(record_field(f"{field.name}.{f}") for f in field.dataType.fieldNames())
            values.append(quote(f"(CASE WHEN {field.name} IS NULL THEN NULL ELSE '(' || {parts} || ')' END)"))
        else:
            values.append(quote(f"CAST({field.name} AS VARCHAR)"))
    body = " || ',' || ".join(values)
    return f"SELECT '{','.join(STAFF_CSV_HEADER)}' AS line UNION ALL SELECT {body} FROM vet_staff"


EXPORT_STAFF_CSV_SQL = _staff_csv_sql()
