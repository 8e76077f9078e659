"""Histories: cleaned visits, owners' contact data over time, and due rabies shots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.functions.expressions import add_years, quarter
from pawledger.operators.joins import checked_broadcast
from pawledger.plans.loads import LOAD_OWNERS_SQL, owners_load
from pawledger.plans.maintenance import CONTACT_FIELDS
from pawledger.plans.stored import open_store
from pawledger.schema import DEFAULT_VET_ID
from pawledger.session import checkpointed
from pawledger.sources.tables import ClinicTables

PRICE_KEY = ["procedure_type", "procedure_subcode"]


# ---------------------------------------------------------------- visits

def clean_visits(visits: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per visit with repaired codes, however often it was sent, priced by its full key.

    Copies of a visit meet in a partially aggregated group, so a visit sent very
    often costs one row per task. Of several price entries for a key the one
    with the smallest procedure_id counts.
    """
    keys = ["pet_id", "procedure_date", *PRICE_KEY, "vet_id", "note"]
    merged = (visits.withColumns({
        "procedure_type": F.upper(F.trim("procedure_type")), "procedure_subcode": F.trim("procedure_subcode"),
        "vet_id": F.coalesce("vet_id", F.lit(DEFAULT_VET_ID).cast("long"))})
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("loads"), F.min("loaded_at").alias("first_loaded")))
    entries = checked_broadcast(prices.groupBy(*PRICE_KEY).agg(F.min_by("price", "procedure_id").alias("price")))
    return (merged.join(entries, PRICE_KEY, "left")
            .select(*keys, quarter("procedure_date").cast("int").alias("quarter"), "price", "loads", "first_loaded"))


def clean_visit_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the visit log as ``clean_history``: codes repaired, re-sent visits merged, prices added."""
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    store.commit({"clean_history": clean_visits(t.visit_log, t.price_list)})
    return store.read("clean_history")


CLEAN_VISIT_HISTORY_SQL = """
WITH v AS (SELECT pet_id, procedure_date, upper(trim(procedure_type)) AS procedure_type,
                  trim(procedure_subcode) AS procedure_subcode, coalesce(vet_id, 1) AS vet_id, note, loaded_at
           FROM visit_log),
p AS (SELECT DISTINCT ON (procedure_type, procedure_subcode) procedure_type, procedure_subcode, price
      FROM price_list ORDER BY procedure_type, procedure_subcode, procedure_id)
SELECT v.pet_id, v.procedure_date, v.procedure_type, v.procedure_subcode, v.vet_id, v.note,
       CAST(quarter(v.procedure_date) AS INT) AS quarter, p.price, count(*)::BIGINT AS loads,
       min(v.loaded_at) AS first_loaded
FROM v LEFT JOIN p ON v.procedure_type = p.procedure_type AND v.procedure_subcode = p.procedure_subcode
GROUP BY ALL
"""


# ---------------------------------------------------------------- contact data

def contact_versions(owners: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each owner's contact data with the span [valid_from, valid_to) in which it held.

    Changes are first reduced to one row per owner and moment, then to one per
    owner and day. What held before a day comes from the days, and what held
    within it from that day's moments alone, so an owner with a flood of changes
    is spread over as many groups as there are days.
    """
    is_update = F.col("op") == "update"
    moments = checkpointed(
        changes.groupBy("owner_id", F.col("changed_at").alias("valid_from")).agg(
            F.max(F.col("op") == "delete").alias("gone"),
            *[F.max_by(c, F.when(is_update & F.col(c).isNotNull(), F.col("change_id"))).alias(c) for c in CONTACT_FIELDS])
        .withColumn("day", F.to_date("valid_from")))
    ends = moments.filter("gone").groupBy("owner_id").agg(F.min("valid_from").alias("end"))

    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("valid_from"))).alias(c) for c in CONTACT_FIELDS]
    days = moments.groupBy("owner_id", "day").agg(*latest).withColumn("loaded", F.lit(None).cast("boolean"))
    first = owners.select("owner_id", F.lit(None).cast("date").alias("day"), *CONTACT_FIELDS,
                          F.lit(True).alias("loaded"))
    earlier = (Window.partitionBy("owner_id").orderBy(F.col("day").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (days.unionByName(first)
              .select("owner_id", "day", F.last("loaded", True).over(earlier).alias("known"),
                      *[F.last(c, True).over(earlier).alias(f"old_{c}") for c in CONTACT_FIELDS])
              .filter("known").join(ends, "owner_id", "left"))

    in_day = Window.partitionBy("owner_id", "day").orderBy("valid_from")
    so_far, until = (in_day.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    states = (moments.join(before, ["owner_id", "day"]).filter("end IS NULL OR valid_from < end")
              .select("owner_id", "day", "valid_from",
                      *[F.coalesce(F.last(c, True).over(so_far), F.col(f"old_{c}")).alias(c) for c in CONTACT_FIELDS],
                      *[F.coalesce(F.last(c, True).over(until), F.col(f"old_{c}")).alias(f"old_{c}")
                        for c in CONTACT_FIELDS]))
    same = F.lit(True)
    for c in CONTACT_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    versions = checkpointed(
        states.filter(~same).select("owner_id", "day", "valid_from", *CONTACT_FIELDS)
        .unionByName(first.select("owner_id", "day", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                  *CONTACT_FIELDS)))

    # A version ends with the next one of its day, else with the first of a later day, else with the owner.
    by_day = Window.partitionBy("owner_id").orderBy(F.col("day").asc_nulls_first())
    following = (versions.groupBy("owner_id", "day").agg(F.min("valid_from").alias("start"))
                 .select(F.col("owner_id").alias("_owner"), F.col("day").alias("_day"),
                         F.lead("start").over(by_day).alias("next_day"))
                 .join(ends.withColumnRenamed("owner_id", "_owner"), "_owner", "left"))
    return (versions.join(following, (F.col("owner_id") == F.col("_owner")) & F.col("day").eqNullSafe(F.col("_day")))
            .select("owner_id", "valid_from",
                    F.coalesce(F.lead("valid_from").over(in_day), "next_day", "end").alias("valid_to"),
                    "email", "phone", "street_address", "city"))


def owner_contact_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store every version of the loaded owners' contact data in ``owner_contact_history``."""
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    owners = checkpointed(owners_load(t.clinic_owners).accepted.select("owner_id", *CONTACT_FIELDS))
    store.commit({"owner_contact_history": contact_versions(owners, t.contact_updates)})
    return store.read("owner_contact_history")


OWNER_CONTACT_HISTORY_SQL = f"""
WITH base AS ({LOAD_OWNERS_SQL}),
gone AS (SELECT owner_id, min(changed_at) AS ended FROM contact_updates WHERE op = 'delete' GROUP BY owner_id),
e AS (SELECT owner_id, NULL::TIMESTAMP AS since, 0 AS change_id, email, phone, street_address, city FROM base
      UNION ALL
      SELECT DISTINCT c.owner_id, c.changed_at, c.change_id, c.email, c.phone, c.street_address, c.city
      FROM contact_updates c LEFT JOIN gone g ON c.owner_id = g.owner_id
      WHERE c.op = 'update' AND (g.ended IS NULL OR c.changed_at < g.ended)
        AND c.owner_id IN (SELECT owner_id FROM base)),
s AS (SELECT owner_id, since, change_id, last_value(email IGNORE NULLS) OVER w AS email,
             last_value(phone IGNORE NULLS) OVER w AS phone,
             last_value(street_address IGNORE NULLS) OVER w AS street_address,
             last_value(city IGNORE NULLS) OVER w AS city
      FROM e WINDOW w AS (PARTITION BY owner_id ORDER BY since NULLS FIRST, change_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY owner_id, since ORDER BY change_id DESC) = 1),
o AS (SELECT *, lag(email) OVER w AS e0, lag(phone) OVER w AS p0, lag(street_address) OVER w AS s0,
             lag(city) OVER w AS c0
      FROM m WINDOW w AS (PARTITION BY owner_id ORDER BY since NULLS FIRST)),
v AS (SELECT * FROM o WHERE since IS NULL OR email IS DISTINCT FROM e0 OR phone IS DISTINCT FROM p0
                         OR street_address IS DISTINCT FROM s0 OR city IS DISTINCT FROM c0)
SELECT v.owner_id, v.since AS valid_from,
       coalesce(lead(v.since) OVER (PARTITION BY v.owner_id ORDER BY v.since NULLS FIRST), g.ended) AS valid_to,
       v.email, v.phone, v.street_address, v.city
FROM v LEFT JOIN gone g ON v.owner_id = g.owner_id
"""


# ---------------------------------------------------------------- rabies reminders

def recall_reminders(spark: SparkSession, data_dir: str, kind: str = "Dog", description: str = "Rabies",
                     as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Pets of one kind whose last shot is a year old by ``as_of``, with every distinct contact of their owner.

    The latest shot per pet is a partial aggregate over the few visits that
    match the price entry. An owner row offers its email, else its phone.
    """
    t = ClinicTables(spark, data_dir)
    entry = checked_broadcast(t.price_list.filter(F.col("description") == description).select(*PRICE_KEY).distinct())
    last = (t.visit_log.filter("procedure_date IS NOT NULL").join(entry, PRICE_KEY, "left_semi")
            .groupBy("pet_id").agg(F.max("procedure_date").alias("last_shot"))
            .withColumn("next_visit", add_years("last_shot")).filter(F.col("next_visit") <= F.lit(as_of)))
    due = t.patients.filter(F.col("kind") == kind).select("pet_id", "name", "owner_id").join(last, "pet_id")
    email = F.when(F.col("email") != "", F.col("email"))
    contacts = (t.clinic_owners.select("owner_id", F.coalesce(email, F.col("phone").cast("string")).alias("contact"))
                .filter("contact IS NOT NULL").distinct())
    return (due.join(contacts, "owner_id", "left")
            .select("pet_id", "contact", "name", "owner_id", "last_shot", "next_visit"))


RECALL_REMINDERS_SQL = """
WITH s AS (SELECT pet_id, max(procedure_date) AS last_shot FROM visit_log
           WHERE (procedure_type, procedure_subcode) IN
                 (SELECT (procedure_type, procedure_subcode) FROM price_list WHERE description = 'Rabies')
           GROUP BY pet_id HAVING max(procedure_date) IS NOT NULL),
c AS (SELECT DISTINCT owner_id, coalesce(nullif(email, ''), CAST(phone AS VARCHAR)) AS contact FROM clinic_owners)
SELECT p.pet_id, c.contact, p.name, p.owner_id, s.last_shot,
       CAST(s.last_shot + INTERVAL 1 YEAR AS DATE) AS next_visit
FROM patients p JOIN s ON p.pet_id = s.pet_id
LEFT JOIN c ON p.owner_id = c.owner_id AND c.contact IS NOT NULL
WHERE p.kind = 'Dog' AND s.last_shot + INTERVAL 1 YEAR <= DATE '2025-01-01'
"""
