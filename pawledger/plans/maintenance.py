"""Table maintenance: merging change feeds, cascades, fills and write-time rules.

Parquet tables have no UPDATE or DELETE, so every change here is a function
from the current tables to new ones; the ``*_into`` helpers write the result
to a ``TableStore`` as one new version, so a change to several tables
appears at once or not at all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.expressions import add_years, uniform_date, uniform_int, uniform_unit
from pawledger.operators.ordering import dense_index
from pawledger.plans.loads import owners_load
from pawledger.sources.store import TableStore
from pawledger.sources.tables import ClinicTables

CONTACT_FIELDS = ("email", "phone", "street_address", "city")
OWNER_COLUMNS = ["owner_id", "name", "surname", "street_address", "city", "state", "state_full", "zip_code",
                 "email", "phone", "data_last_updated"]


def _stamp(as_of: date | None) -> Column:
    """Midnight of ``as_of`` (today by default) as a timestamp without zone."""
    day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return day.cast("timestamp_ntz")


# ---------------------------------------------------------------- contact change feed

def change_summary(changes: DataFrame) -> DataFrame:
    """Per owner code: whether any delete or update exists, and for each contact
    field the value of the latest update (by changed_at, then change_id) that sets it.

    This is one aggregation with partial aggregates on every executor, so an
    owner with a flood of changes costs one row per map task, and repeated
    messages change nothing.
    """
    is_update = F.col("op") == "update"
    order = F.struct("changed_at", "change_id")
    aggs = [F.max((F.col("op") == "delete").cast("int")).alias("_deleted"),
            F.max(is_update.cast("int")).alias("_updated"),
            F.max(F.when(is_update, order)).alias("_last_update")]
    for c in CONTACT_FIELDS:
        aggs.append(F.max_by(F.col(c), F.when(is_update & F.col(c).isNotNull(), order)).alias(f"_new_{c}"))
        aggs.append(F.max(F.when(is_update & F.col(c).isNotNull(), order)).alias(f"_at_{c}"))
    return changes.groupBy("owner_id").agg(*aggs)


def merge_change_summary(owners: DataFrame, summary: DataFrame, as_of: date | None = None) -> DataFrame:
    """Apply a change summary to owners: drop deleted codes, set changed fields, restamp.

    A delete removes the owner for good (there is no re-insert), so any
    update ordered after it is ignored with it; for owners that remain, every
    update applies, and the latest non-NULL value of each field wins.
    """
    joined = owners.join(summary, "owner_id", "left").filter(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    updated = F.coalesce(F.col("_updated"), F.lit(0)) == 1
    values = {c: F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in CONTACT_FIELDS}
    values["data_last_updated"] = F.when(updated, _stamp(as_of)).otherwise(F.col("data_last_updated")) \
        .alias("data_last_updated")
    return joined.select(*[values.get(c, F.col(c)) for c in OWNER_COLUMNS])


def contact_updates_apply(owners: DataFrame, changes: DataFrame, as_of: date | None = None) -> DataFrame:
    return merge_change_summary(owners, change_summary(changes), as_of)


def ignored_changes(owners: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes with no effect: codes absent from the owners, and changes after the owner's first delete."""
    messages = changes.dropDuplicates(["change_id"])
    order = F.struct("changed_at", "change_id")
    unknown = (messages.join(owners.select("owner_id").distinct(), "owner_id", "left_anti")
               .withColumn("reason", F.lit("unknown owner")))
    first_delete = (messages.filter(F.col("op") == "delete").groupBy("owner_id")
                    .agg(F.min(order).alias("_first_delete")))
    after = (messages.join(owners.select("owner_id").distinct(), "owner_id", "left_semi")
             .join(first_delete, "owner_id")
             .filter(order > F.col("_first_delete"))
             .drop("_first_delete").withColumn("reason", F.lit("owner already deleted")))
    return unknown.unionByName(after)


def apply_contact_updates(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Owners after the whole contact change feed, on top of the loaded owners table."""
    t = ClinicTables(spark, data_dir)
    base = owners_load(t.clinic_owners).accepted
    return contact_updates_apply(base, t.contact_updates, as_of)


def apply_contact_updates_into(store: TableStore, changes: DataFrame, as_of: date | None = None) -> int:
    """Write the merged owners and the ignored changes to the store as one new version."""
    owners = store.read("owners")
    return store.commit({"owners": contact_updates_apply(owners, changes, as_of),
                         "owners_ignored_changes": ignored_changes(owners, changes)})


# ---------------------------------------------------------------- cascades

def cascade_delete(owners: DataFrame, patients: DataFrame, visits: DataFrame, codes: DataFrame):
    """Remove owners with the given codes, their pets, and those pets' visits.

    Returns the remaining (owners, patients, visits) and a per-table count of
    removed and remaining rows. Rows whose key is NULL stay.
    """
    codes = codes.filter(F.col("owner_id").isNotNull()).distinct()
    gone_codes = codes.withColumn("_gone", F.lit(True))
    owners_m = owners.join(gone_codes, "owner_id", "left")
    pets_m = patients.join(gone_codes, "owner_id", "left")
    gone_pets = pets_m.filter(F.col("_gone")).select("pet_id").distinct().withColumn("_gone", F.lit(True))
    visits_m = visits.join(gone_pets, "pet_id", "left")

    def counts(name, df):
        return df.agg(F.lit(name).alias("table_name"),
                      F.count_if(F.col("_gone").isNotNull()).alias("deleted_rows"),
                      F.count_if(F.col("_gone").isNull()).alias("remaining_rows"))

    summary = counts("clinic_owners", owners_m).unionByName(counts("patients", pets_m)).unionByName(
        counts("visit_log", visits_m))
    keep = F.col("_gone").isNull()
    remaining = (owners_m.filter(keep).select(*owners.columns), pets_m.filter(keep).select(*patients.columns),
                 visits_m.filter(keep).select(*visits.columns))
    return remaining, summary


def deleted_owner_codes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("op") == "delete").select("owner_id")


def cascade_delete_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and remaining per table when owners named by delete messages go."""
    t = ClinicTables(spark, data_dir)
    _, summary = cascade_delete(t.clinic_owners, t.patients, t.visit_log, deleted_owner_codes(t.contact_updates))
    return summary


CASCADE_DELETE_OWNERS_SQL = """
WITH codes AS (SELECT DISTINCT owner_id FROM contact_updates WHERE op = 'delete'),
gone_pets AS (SELECT DISTINCT pet_id FROM patients WHERE owner_id IN (SELECT owner_id FROM codes))
SELECT 'clinic_owners' AS table_name,
       count(*) FILTER (WHERE owner_id IN (SELECT owner_id FROM codes))::BIGINT AS deleted_rows,
       count(*) FILTER (WHERE owner_id NOT IN (SELECT owner_id FROM codes))::BIGINT AS remaining_rows
FROM clinic_owners
UNION ALL
SELECT 'patients', count(*) FILTER (WHERE owner_id IN (SELECT owner_id FROM codes))::BIGINT,
       count(*) FILTER (WHERE owner_id IS NULL OR owner_id NOT IN (SELECT owner_id FROM codes))::BIGINT
FROM patients
UNION ALL
SELECT 'visit_log', count(*) FILTER (WHERE pet_id IN (SELECT pet_id FROM gone_pets))::BIGINT,
       count(*) FILTER (WHERE pet_id IS NULL OR pet_id NOT IN (SELECT pet_id FROM gone_pets))::BIGINT
FROM visit_log
"""


def cascade_delete_into(store: TableStore, codes: DataFrame) -> int:
    """Write the remaining owners, pets and history as one new store version."""
    (owners, pets, visits), _ = cascade_delete(store.read("owners"), store.read("pets"), store.read("history"),
                                               codes)
    return store.commit({"owners": owners, "pets": pets, "history": visits})


def owner_code_map(owners: DataFrame) -> DataFrame:
    """Old-to-new code map: every code with leading zeros maps to itself without them."""
    codes = owners.select("owner_id").filter(F.col("owner_id").isNotNull()).distinct()
    return (codes.filter(F.col("owner_id").startswith("0"))
            .select(F.col("owner_id").alias("old_code"),
                    F.regexp_replace("owner_id", "^0+", "").alias("new_code")))


def code_map_conflicts(owners: DataFrame, code_map: DataFrame) -> DataFrame:
    """New codes that already exist as owner codes, or that two old codes share."""
    existing = owners.select(F.col("owner_id").alias("new_code")).distinct()
    clash = code_map.join(existing, "new_code", "left_semi").select("new_code", F.lit("exists").alias("reason"))
    shared = (code_map.groupBy("new_code").count().filter(F.col("count") > 1)
              .select("new_code", F.lit("shared").alias("reason")))
    return clash.unionByName(shared)


def recode_owner_refs(df: DataFrame, code_map: DataFrame, column: str = "owner_id") -> DataFrame:
    """Replace ``column`` by its new code where the old code is in the map; others stay."""
    return (df.join(code_map, df[column] == code_map["old_code"], "left")
            .withColumn(column, F.coalesce(F.col("new_code"), F.col(column)))
            .drop("old_code", "new_code"))


def cascade_update_owner_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient with its owner code normalised (leading zeros removed where the owner's code had them)."""
    t = ClinicTables(spark, data_dir)
    code_map = owner_code_map(t.clinic_owners)
    if not code_map_conflicts(t.clinic_owners, code_map).isEmpty():
        raise ValueError("owner code change rejected: a new code already exists")
    return recode_owner_refs(t.patients.select("pet_id", "owner_id"), code_map)


CASCADE_UPDATE_OWNER_CODES_SQL = """
WITH m AS (SELECT DISTINCT owner_id AS old_code, ltrim(owner_id, '0') AS new_code FROM clinic_owners
           WHERE owner_id LIKE '0%')
SELECT p.pet_id, coalesce(m.new_code, p.owner_id) AS owner_id FROM patients p LEFT JOIN m ON p.owner_id = m.old_code
"""


def cascade_update_into(store: TableStore) -> int:
    """Rewrite owner codes in owners and pets as one version; raise if a new code already exists."""
    owners, pets = store.read("owners"), store.read("pets")
    code_map = owner_code_map(owners)
    conflicts = code_map_conflicts(owners, code_map)
    if conflicts.limit(1).count():
        raise ValueError("owner code change rejected: a new code already exists")
    return store.commit({"owners": recode_owner_refs(owners, code_map), "pets": recode_owner_refs(pets, code_map)})


# ---------------------------------------------------------------- derived columns and notices

def visit_due_dates(spark: SparkSession, data_dir: str, vaccination_type: str = "IMMUNIZATION") -> DataFrame:
    """Each visit with a due date one calendar year later for vaccinations only."""
    visits = ClinicTables(spark, data_dir).visit_log
    return visits.select(
        "pet_id", "procedure_date", "procedure_type", "procedure_subcode",
        F.when(F.col("procedure_type") == vaccination_type, add_years("procedure_date")).alias("next_due"))


VISIT_DUE_DATES_SQL = """
SELECT pet_id, procedure_date, procedure_type, procedure_subcode,
       CASE WHEN procedure_type = 'IMMUNIZATION' THEN CAST(procedure_date + INTERVAL 1 YEAR AS DATE) END AS next_due
FROM visit_log
"""

# Arguments of the owners' insert reminder, in order.
NOTICE_ARGUMENTS = ("phone", "other information")


def insert_notices(rows: DataFrame, key: str = "owner_id", arguments=NOTICE_ARGUMENTS) -> DataFrame:
    """One reminder per inserted row and argument; the rows themselves are unchanged."""
    exploded = rows.select(key, F.posexplode(F.array(*[F.lit(a) for a in arguments])).alias("_pos", "_arg"))
    return exploded.select(
        key, (F.col("_pos") + 1).cast("int").alias("position"),
        F.format_string("Check if you can find '%s'and add data during next visit", F.col("_arg")).alias("notice"))


def owner_insert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminder notices for every owner row treated as one inserted batch."""
    return insert_notices(ClinicTables(spark, data_dir).clinic_owners)


OWNER_INSERT_NOTICES_SQL = """
SELECT owner_id, 1 AS position, 'Check if you can find ''phone''and add data during next visit' AS notice
FROM clinic_owners
UNION ALL
SELECT owner_id, 2, 'Check if you can find ''other information''and add data during next visit' FROM clinic_owners
"""


# ---------------------------------------------------------------- repeatable random fills

def fill_signup_dates(spark: SparkSession, data_dir: str, lo: str = "2012-01-01", hi: str = "2016-01-01",
                      seed: int = 7) -> DataFrame:
    """Each pet's sign-up date drawn uniformly from [lo, hi] by seed and pet id."""
    pets = ClinicTables(spark, data_dir).patients
    return pets.select("pet_id", uniform_date(lo, hi, seed, "pet_id").alias("sign_up"))


def fill_missing_vets(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Visits whose vet is NULL get a vet drawn uniformly from the staff by seed and row content.

    Distinct vet ids are numbered 0..n-1 once; each visit's draw is a hash of
    the seed and the whole row, so equal rows get the same vet and the result
    does not depend on partitioning.
    """
    t = ClinicTables(spark, data_dir)
    visits = t.visit_log
    n = t.vet_staff.filter(F.col("vet_id").isNotNull()).select("vet_id").distinct().count()
    if n == 0:
        return visits
    index = dense_index(t.vet_staff, "vet_id", "_idx")
    draw = F.floor(uniform_unit(seed, *visits.columns) * F.lit(n)).cast("long")
    picked = index.select(F.col("_idx"), F.col("vet_id").alias("_picked"))
    # Nearly all visits have a vet; they pass through without a join.
    filled = (visits.filter("vet_id IS NULL").withColumn("_idx", draw).join(picked, "_idx", "left")
              .withColumn("vet_id", F.col("_picked")).select(*visits.columns))
    return visits.filter("vet_id IS NOT NULL").unionByName(filled)


def fill_owner_contacts(spark: SparkSession, data_dir: str, domain: str = "clinic.example",
                        seed: int = 7) -> DataFrame:
    """Missing or empty emails become name@domain; missing phones are made from the owner code.

    A made phone reads 48, two digits 1..9, the code's digits, and one digit
    1..9, the digits drawn from the seed and the owner code.
    """
    owners = ClinicTables(spark, data_dir).clinic_owners
    email = F.when(F.col("email").isNull() | (F.col("email") == ""),
                   F.concat(F.col("name"), F.lit("@" + domain))).otherwise(F.col("email"))
    digits = [uniform_int(seed + i, 1, 9, "owner_id").cast("string") for i in range(3)]
    made = F.concat(F.lit("48"), digits[0], digits[1], F.regexp_replace("owner_id", "[^0-9]", ""), digits[2])
    phone = F.coalesce(F.col("phone"), made.cast("long"))
    return owners.select("owner_id", email.alias("email"), phone.alias("phone"))


def ignored_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that have no effect on the loaded owners, with the reason."""
    t = ClinicTables(spark, data_dir)
    return ignored_changes(owners_load(t.clinic_owners).accepted, t.contact_updates)
