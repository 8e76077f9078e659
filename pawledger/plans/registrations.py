"""Registering new patients from folders of registration files, load after load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.checks import first_failed_rule
from pawledger.operators.maintain import row_rules
from pawledger.operators.ordering import assign_keys
from pawledger.plans import loads
from pawledger.plans.stored import open_store
from pawledger.schema import CLINIC_RULES, TableRules
from pawledger.session import checkpointed
from pawledger.sources.store import TableStore
from pawledger.sources.tables import ClinicTables

# Loads run by folder; a folder's lines count by file and line number.
LINE_ORDER = ["load_folder", "file_name", "line_no"]


def judged_lines(lines: DataFrame, owners: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The parsed lines with the ``rule`` that keeps each out, NULL for those to register.

    A patient code counts once, on its first good line; ``codes`` are those
    registered before. Good lines are reduced to one per code before they are
    joined, so a code sent very often costs one row per task.
    """
    patient = CLINIC_RULES["patients"]
    known = owners.select(F.col("owner_id").alias("_owner")).distinct()
    parsed = (loads.parse_intake_lines(lines)
              .withColumns({"gender": loads.recode_gender(F.col("gender")),
                            "load_folder": F.regexp_extract("file_name", "(?s)^(.*)/", 1)})
              .join(known, F.col("owner_id") == F.col("_owner"), "left"))
    rule = F.coalesce("rule", first_failed_rule(
        row_rules(TableRules(required=("pet_code", "name", "kind", "gender"), widths=patient.widths,
                             ranges=patient.ranges))
        + [("foreign_key:owner_id", F.col("owner_id").isNotNull() & F.col("_owner").isNull())]))
    judged = checkpointed(parsed.withColumn("rule", rule).drop("_owner"))
    first = (judged.filter("rule IS NULL").groupBy(F.col("pet_code").alias("_code"))
             .agg(F.min(F.struct(*LINE_ORDER)).alias("_first")))
    if codes is not None:
        first = first.join(codes.select(F.col("pet_code").alias("_code")), "_code", "left_anti")
    repeated = F.when(F.col("rule").isNull() & ~F.struct(*LINE_ORDER).eqNullSafe(F.col("_first")),
                      F.lit("key_exists:pet_code"))
    return (judged.join(first, F.col("pet_code") == F.col("_code"), "left")
            .withColumn("rule", F.coalesce("rule", repeated)).drop("_code", "_first"))


def register_lines(store: TableStore, lines: DataFrame, owners: DataFrame, as_of: date | None = None) -> int:
    """Append the patients of registration lines to the stored pets; return how many there were.

    Their keys are reserved in the store before they are given out, so neither
    a repeated nor a failed load lets a key occur twice. ``registrations`` keeps
    the accepted lines of all loads, ``registrations_refused`` the others.
    """
    codes = None
    if "registrations" in store.tables():
        codes = store.read("registrations")
        lines = lines.join(codes, ["file_name", "line_no"], "left_anti")
    judged = checkpointed(judged_lines(lines, owners, codes))
    accepted = judged.filter("rule IS NULL").drop("rule")
    n, pets = accepted.count(), store.read("pets")
    appends = {}
    if n:
        last = store.reserve_keys("pets", n, above=pets.agg(F.max("pet_id")).first()[0] or 0)
        day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
        keyed = checkpointed(assign_keys(accepted, LINE_ORDER, last, "pet_id").withColumn("sign_up", day)
                             .select(*loads.INTAKE_COLUMNS))
        appends = {"pets": keyed.select(*pets.columns), "registrations": keyed}
    elif codes is None:
        appends = {"registrations": accepted.selectExpr("cast(null as long) pet_id", "*", "cast(null as date) sign_up")
                   .select(*loads.INTAKE_COLUMNS)}
    refused = judged.filter("rule IS NOT NULL").drop("load_folder")
    if codes is None or not refused.isEmpty():
        store.commit({"registrations_refused": refused}, appends=appends)
    elif appends:
        store.commit(appends=appends)
    return n


def register_patients(spark: SparkSession, data_dir: str, as_of: date | None = None,
                      folder: str | None = None) -> DataFrame:
    """Register the patients of all registration folders in order; return every accepted line with its new key.

    The stored ``pets`` begin as the known patients. Running the job again on
    the same ``folder`` registers only lines that have come in since.
    """
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    if "pets" not in store.tables():
        store.commit({"pets": t.patients})
    register_lines(store, t.intake_lines, t.clinic_owners, as_of)
    return store.read("registrations")
