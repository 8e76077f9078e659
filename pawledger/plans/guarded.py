"""Changes to whole clinic tables that keep their rules: guarded inserts and updates, cascades, new keys and types.

Every job stores its tables as one new version of a ``TableStore`` (``folder``,
or a fresh one under the shared folder), so related tables change together or
not at all, and lists beside them what was refused and why.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.expressions import quarter
from pawledger.operators.checks import first_failed_rule, union_all
from pawledger.operators.joins import KEY_BROADCAST_LIMIT, checked_broadcast
from pawledger.operators.maintain import row_rules
from pawledger.operators.ordering import assign_keys
from pawledger.plans import loads
from pawledger.plans.maintenance import contact_updates_apply
from pawledger.plans.stored import open_store
from pawledger.schema import CLINIC_RULES, DEFAULT_VET_ID, RAW_SCHEMAS, TableRules
from pawledger.session import checkpointed, new_work_dir
from pawledger.sources.csv_io import load_delimited, write_delimited
from pawledger.sources.tables import ClinicTables


# ---------------------------------------------------------------- guarded updates and inserts

def guarded_contact_updates(spark: SparkSession, data_dir: str, as_of: date | None = None,
                            folder: str | None = None) -> DataFrame:
    """Store the owners after the contact change feed, leaving out every update that breaks a width rule.

    A refused update sets nothing and does not stamp its owner; it is listed in
    ``owners_refused_updates`` with the rule. Deletes are never refused.
    """
    t = ClinicTables(spark, data_dir)
    widths = {c: n for c, n in CLINIC_RULES["clinic_owners"].widths.items() if c in t.contact_updates.columns
              and c != "owner_id"}
    broken = F.when(F.col("op") == "update", first_failed_rule(row_rules(TableRules(widths=widths))))
    checked = t.contact_updates.withColumn("rule", broken)
    owners = loads.owners_load(t.clinic_owners).accepted
    store = open_store(spark, folder)
    store.commit({"owners": contact_updates_apply(owners, checked.filter("rule IS NULL").drop("rule"), as_of),
                  "owners_refused_updates": checked.filter("rule IS NOT NULL").dropDuplicates(["change_id"])})
    return store.read("owners")


GUARDED_CONTACT_UPDATES_SQL = f"""
WITH base AS ({loads.LOAD_OWNERS_SQL}),
u AS (SELECT owner_id, last(email ORDER BY changed_at, change_id) FILTER (WHERE email IS NOT NULL) AS email,
             last(phone ORDER BY changed_at, change_id) FILTER (WHERE phone IS NOT NULL) AS phone,
             last(street_address ORDER BY changed_at, change_id) FILTER (WHERE street_address IS NOT NULL) AS street,
             last(city ORDER BY changed_at, change_id) FILTER (WHERE city IS NOT NULL) AS city
      FROM contact_updates
      WHERE op = 'update' AND coalesce(length(email), 0) <= 32 AND coalesce(length(street_address), 0) <= 32
        AND coalesce(length(city), 0) <= 32
      GROUP BY owner_id)
SELECT b.owner_id, b.name, b.surname, coalesce(u.street, b.street_address) AS street_address,
       coalesce(u.city, b.city) AS city, b.state, b.state_full, b.zip_code, coalesce(u.email, b.email) AS email,
       coalesce(u.phone, b.phone) AS phone,
       CASE WHEN u.owner_id IS NULL THEN b.data_last_updated ELSE CAST(current_date AS TIMESTAMP) END AS data_last_updated
FROM base b LEFT JOIN u ON b.owner_id = u.owner_id
WHERE b.owner_id NOT IN (SELECT owner_id FROM contact_updates WHERE op = 'delete')
"""


def patient_inserts(patients: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per insert (the patients of one owner code): its rows, its bad rows and a rule that one breaks.

    Row rules are counted with a partial aggregate before the owner codes are
    looked up, so an owner of very many patients meets the owners as one row.
    """
    rules = CLINIC_RULES["patients"]
    broken = first_failed_rule(row_rules(TableRules(required=("name", "kind", "gender"), widths=rules.widths,
                                                    ranges=rules.ranges)))
    inserts = (patients.select("owner_id", broken.alias("rule")).groupBy("owner_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("rule").alias("bad"), F.min("rule").alias("rule")))
    codes = owners.select("owner_id").distinct().withColumn("known", F.lit(True))
    orphaned = F.col("owner_id").isNotNull() & F.col("known").isNull()
    return (inserts.join(codes, "owner_id", "left")
            .select("owner_id", "rows", F.when(orphaned, F.col("rows")).otherwise(F.col("bad")).alias("bad_rows"),
                    F.when(orphaned, F.lit("foreign_key:owner_id")).otherwise(F.col("rule")).alias("rule")))


def guarded_patient_inserts(spark: SparkSession, data_dir: str, as_of: date | None = None,
                            folder: str | None = None) -> DataFrame:
    """Insert all patients of an owner at once or not at all, and report every insert.

    Stored ``pets`` carry the write date as sign-up; ``pets_refused`` lists the
    refused inserts with a broken rule.
    """
    t = ClinicTables(spark, data_dir)
    inserts = checkpointed(patient_inserts(t.patients, t.clinic_owners))
    refused = inserts.filter("bad_rows > 0")
    day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    codes = checked_broadcast(refused.select(F.col("owner_id").alias("_code")))
    stored = t.patients.join(codes, F.col("owner_id").eqNullSafe(F.col("_code")), "left_anti").withColumn("sign_up", day)
    open_store(spark, folder).commit({"pets": stored, "pets_refused": refused})
    return inserts.select("owner_id", "rows", "bad_rows",
                          F.when(F.col("bad_rows") == 0, F.col("rows")).otherwise(F.lit(0)).alias("stored_rows"))


GUARDED_PATIENT_INSERTS_SQL = """
WITH f AS (SELECT owner_id, name IS NULL OR kind IS NULL OR gender IS NULL OR length(name) > 50 OR length(kind) > 8
                  OR length(gender) > 8 OR coalesce(age NOT BETWEEN 0 AND 19, false)
                  OR (owner_id IS NOT NULL AND owner_id NOT IN (SELECT owner_id FROM clinic_owners)) AS bad
           FROM patients),
g AS (SELECT owner_id, count(*)::BIGINT AS n, (count(*) FILTER (WHERE bad))::BIGINT AS bad FROM f GROUP BY owner_id)
SELECT owner_id, n AS rows, bad AS bad_rows, CASE WHEN bad = 0 THEN n ELSE 0 END AS stored_rows FROM g
"""


# ---------------------------------------------------------------- cascades and new keys

def cascade_delete_vets(spark: SparkSession, data_dir: str, vet_ids: Sequence[int] = (2, 4),
                        folder: str | None = None) -> DataFrame:
    """Store staff and visits without the given vets, and count the rows removed and left per table.

    Ids without a staff row remove nothing. The ids are few, so both tables are
    only filtered, never shuffled.
    """
    t = ClinicTables(spark, data_dir)
    leaving = [r.vet_id for r in t.vet_staff.filter(F.col("vet_id").isin(list(vet_ids))).select("vet_id").distinct()
               .collect()]
    gone = F.coalesce(F.col("vet_id").isin(leaving), F.lit(False))
    tables = {"vet_staff": t.vet_staff, "visit_log": t.visit_log}
    open_store(spark, folder).commit({name: df.filter(~gone) for name, df in tables.items()})
    return union_all([df.agg(F.lit(name).alias("table_name"), F.count_if(gone).alias("deleted_rows"),
                             F.count_if(~gone).alias("remaining_rows")) for name, df in tables.items()])


CASCADE_DELETE_VETS_SQL = """
WITH g AS (SELECT vet_id FROM vet_staff WHERE vet_id IN (2, 4))
SELECT 'vet_staff' AS table_name, count(*) FILTER (WHERE vet_id IN (FROM g))::BIGINT AS deleted_rows,
       count(*) FILTER (WHERE vet_id IS NULL OR vet_id NOT IN (FROM g))::BIGINT AS remaining_rows FROM vet_staff
UNION ALL
SELECT 'visit_log', count(*) FILTER (WHERE vet_id IN (FROM g))::BIGINT,
       count(*) FILTER (WHERE vet_id IS NULL OR vet_id NOT IN (FROM g))::BIGINT FROM visit_log
"""


def renumber_patients(spark: SparkSession, data_dir: str, first_key: int = 101,
                      folder: str | None = None) -> DataFrame:
    """Give patients consecutive keys in order of registration and carry them into their visits.

    All keys change in one join, so no key is changed twice. Visits of unknown
    patients leave the log and are listed in ``visits_without_patient``.
    """
    t = ClinicTables(spark, data_dir)
    keys = assign_keys(t.patients.select("pet_id", "sign_up"), ["sign_up", "pet_id"], first_key - 1, "_new")
    keys = checkpointed(keys.select("pet_id", "_new"))

    def renumbered(df: DataFrame) -> DataFrame:
        return df.join(keys, "pet_id").withColumn("pet_id", F.col("_new")).select(*df.columns)

    with_pet = t.visit_log.filter("pet_id IS NOT NULL")
    store = open_store(spark, folder)
    store.commit({"patients": renumbered(t.patients),
                  "visit_log": renumbered(with_pet).unionByName(t.visit_log.filter("pet_id IS NULL")),
                  "visits_without_patient": with_pet.join(keys, "pet_id", "left_anti")})
    return store.read("visit_log")


RENUMBER_PATIENTS_SQL = """
WITH k AS (SELECT pet_id, 100 + row_number() OVER (ORDER BY sign_up NULLS LAST, pet_id) AS new_id FROM patients)
SELECT k.new_id AS pet_id, v.procedure_date, v.procedure_type, v.procedure_subcode, v.vet_id, v.batch_id,
       v.loaded_at, v.note
FROM visit_log v LEFT JOIN k ON v.pet_id = k.pet_id WHERE v.pet_id IS NULL OR k.new_id IS NOT NULL
"""


# ---------------------------------------------------------------- files and types

def load_visit_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the visit log as CSV files and load them into declared columns; one bad row fails the whole load."""
    folder = folder or new_work_dir(spark, "visit-csv")
    write_delimited(ClinicTables(spark, data_dir).visit_log, f"{folder}/csv")
    return load_delimited(spark, f"{folder}/csv", RAW_SCHEMAS["visit_log"], f"{folder}/visits", multiline=True)


LOAD_VISIT_CSV_SQL = "SELECT * FROM visit_log"

# Text columns that hold codes. A registration line holds its pet's code before the first comma.
CODE_COLUMNS = (("clinic_owners", "owner_id"), ("clinic_owners", "zip_code"), ("patients", "owner_id"),
                ("price_list", "procedure_subcode"), ("visit_log", "procedure_subcode"), ("intake_lines", "pet_code"))


def whole_number(text: Column | str) -> Column:
    """A text as a 64-bit integer: digits with an optional sign and outer spaces; anything else is NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("long"))


def retype_codes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the tables with every code column that converts wholly as a number, and list each value with its number."""
    t = ClinicTables(spark, data_dir)
    tables = {name: t.table(name) for name, _ in CODE_COLUMNS}
    tables["intake_lines"] = tables["intake_lines"].withColumn(
        "pet_code", F.when(F.col("line_no") > 1, F.substring_index("line", ",", 1)))
    values = checkpointed(union_all([
        tables[name].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value",
                whole_number("value").alias("number"), "rows")
        for name, column in CODE_COLUMNS]))
    failing = {tuple(r) for r in values.filter("number IS NULL").select("table_name", "column_name").distinct().collect()}
    for name, column in CODE_COLUMNS:
        if (name, column) not in failing:
            tables[name] = tables[name].withColumn(column, whole_number(column))
    open_store(spark, folder).commit(tables)
    return values


RETYPE_CODES_SQL = """
WITH v AS (SELECT 'clinic_owners' AS table_name, 'owner_id' AS column_name, owner_id AS value FROM clinic_owners
           UNION ALL SELECT 'clinic_owners', 'zip_code', zip_code FROM clinic_owners
           UNION ALL SELECT 'patients', 'owner_id', owner_id FROM patients
           UNION ALL SELECT 'price_list', 'procedure_subcode', procedure_subcode FROM price_list
           UNION ALL SELECT 'visit_log', 'procedure_subcode', procedure_subcode FROM visit_log
           UNION ALL SELECT 'intake_lines', 'pet_code', split_part(line, ',', 1) FROM intake_lines WHERE line_no > 1)
SELECT table_name, column_name, value,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN try_cast(trim(value) AS BIGINT) END AS number,
       count(*)::BIGINT AS rows
FROM v WHERE value IS NOT NULL GROUP BY table_name, column_name, value
"""


# ---------------------------------------------------------------- the whole database

def judged_visits(visits: DataFrame, pets: DataFrame, vets: DataFrame) -> DataFrame:
    """The visits as history rows, with the ``rule`` that keeps a visit out (NULL if none does)."""
    # Few visits refer to pets that are not stored. These pets are looked up, so no visit is shuffled.
    lost_pets = checked_broadcast(visits.select(F.col("pet_id").alias("_lost_pet")).filter("_lost_pet IS NOT NULL")
                                  .distinct().join(pets, F.col("_lost_pet") == F.col("pet_id"), "left_anti"),
                                  KEY_BROADCAST_LIMIT, materialize=True)
    vet_ids = checked_broadcast(vets.select(F.col("vet_id").alias("_vet"), F.lit(True).alias("_vet_known")),
                                materialize=True)
    vet = F.coalesce(F.col("vet_id"), F.lit(DEFAULT_VET_ID).cast("long"))
    rule = first_failed_rule([("foreign_key:pet_id", F.col("_lost_pet").isNotNull()),
                              ("foreign_key:vet_id", F.col("_vet_known").isNull())])
    return (visits.select("pet_id", "procedure_date", "procedure_type", "procedure_subcode",
                          quarter("procedure_date").cast("int").alias("quarter"), vet.alias("vet_id"), "batch_id")
              .join(vet_ids, F.col("vet_id") == F.col("_vet"), "left")
              .join(lost_pets, F.col("pet_id") == F.col("_lost_pet"), "left")
              .select(*loads.HISTORY_COLUMNS, rule.alias("rule")))


def rebuild_clinic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild all five clinic tables, parents first, and count the rows stored and kept out.

    Children are checked against the loaded parents, so no stored row refers to
    a row in quarantine. Visits are judged one by one, whatever batch they came in.
    """
    t = ClinicTables(spark, data_dir)
    owners = loads.owners_load(t.clinic_owners)
    codes = checkpointed(owners.accepted.select("owner_id"))
    pets = loads.patients_load(t.patients, codes)
    vets = loads.vet_staff_load(t.vet_staff)
    visits = judged_visits(t.visit_log, pets.accepted, vets.accepted)
    history = loads.LoadResult("history", visits.filter("rule IS NULL").drop("rule"), visits.filter("rule IS NOT NULL"))

    raw = {"owners": t.clinic_owners, "procedure": t.price_list, "vets": t.vet_staff, "pets": t.patients,
           "history": t.visit_log}
    results = [owners, loads.price_list_load(t.price_list), vets, pets, history]
    store = open_store(spark, folder)
    store.commit({r.table: r.accepted for r in results} | {f"{r.table}_quarantine": r.quarantined for r in results})

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    # Repeats of a stored owner row are merged into it, so raw owner rows are kept out by their code only.
    kept_out = {r.table: store.read(f"{r.table}_quarantine") for r in results}
    kept_out["owners"] = t.clinic_owners.join(codes, "owner_id", "left_anti")
    return union_all([count(raw[name], "raw_rows").crossJoin(count(store.read(name), "stored_rows"))
                      .crossJoin(count(kept_out[name], "quarantined_rows"))
                      .select(F.lit(name).alias("table_name"), "raw_rows", "stored_rows", "quarantined_rows")
                      for name in raw])


REBUILD_CLINIC_SQL = f"""
WITH o AS ({loads.LOAD_OWNERS_SQL}), c AS ({loads.LOAD_PRICE_LIST_SQL}), s AS ({loads.LOAD_VET_STAFF_SQL}),
p AS (SELECT * FROM ({loads.LOAD_PATIENTS_SQL}) WHERE owner_id IS NULL OR owner_id IN (SELECT owner_id FROM o)),
h AS (SELECT * FROM visit_log WHERE coalesce(vet_id, 1) IN (SELECT vet_id FROM s)
      AND (pet_id IS NULL OR pet_id IN (SELECT pet_id FROM p))),
n AS (SELECT 'owners' AS table_name, (SELECT count(*) FROM clinic_owners) AS raw_rows, (SELECT count(*) FROM o) AS stored
      UNION ALL SELECT 'procedure', (SELECT count(*) FROM price_list), (SELECT count(*) FROM c)
      UNION ALL SELECT 'vets', (SELECT count(*) FROM vet_staff), (SELECT count(*) FROM s)
      UNION ALL SELECT 'pets', (SELECT count(*) FROM patients), (SELECT count(*) FROM p)
      UNION ALL SELECT 'history', (SELECT count(*) FROM visit_log), (SELECT count(*) FROM h))
SELECT table_name, raw_rows, stored AS stored_rows,
       CASE WHEN table_name = 'owners'
            THEN (SELECT count(*) FROM clinic_owners WHERE owner_id NOT IN (SELECT owner_id FROM o))
            ELSE raw_rows - stored END AS quarantined_rows
FROM n
"""
