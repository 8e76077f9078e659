"""The clinic's analysis reports as DataFrame jobs.

Each public function takes ``(spark, data_dir, **parameters)``, reads the
clinic tables it needs from ``data_dir`` and returns a lazy DataFrame; the
parameters default to the values the clinic uses. Top-k reports break ties
on the remaining output columns, so their answer does not depend on
partitioning.

Reports that price visits join them to the price list on one half of its
(type, subcode) key, as the clinic's own queries do; see
``pawledger.operators.joins``. Those reports aggregate visits per join key
before the fan-out, so the largest intermediate stays at the size of the
aggregated visits rather than visits times matching entries.

Each report has a DuckDB statement beside it (``*_SQL``) that states the same
result over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.functions.clinic import (contact_details, full_name, gross_price, highest_salary, price_band,
                                        price_category, total_pay)
from pawledger.functions.expressions import add_years, int_div, quarter, round_half_away
from pawledger.operators.joins import (checked_broadcast, half_key, match_keys, price_entries, price_summary,
                                       priced_visit_counts, row_multiplicity)
from pawledger.operators.ordering import ascending, percent_rank, top_k
from pawledger.plans.params import busiest_pet, most_common
from pawledger.sources.tables import ClinicTables

OWNER_COLUMNS = ["owner_id", "name", "surname", "street_address", "city", "state", "state_full", "zip_code",
                 "email", "phone", "data_last_updated"]


# ---------------------------------------------------------------- owners and pets

def top_cities(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Cities with the most owner rows, as stored (repeats count)."""
    owners = ClinicTables(spark, data_dir).clinic_owners
    counts = owners.groupBy("city").agg(F.count(F.lit(1)).alias("clients"))
    return top_k(counts, k, [F.col("clients").desc(), F.col("city").asc_nulls_last()])


TOP_CITIES_SQL = """
SELECT city, count(*)::BIGINT AS clients FROM clinic_owners GROUP BY city
ORDER BY clients DESC, city ASC NULLS LAST LIMIT 1
"""


def kind_mix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Patients per kind, exactly as stored, largest first."""
    pets = ClinicTables(spark, data_dir).patients
    counts = pets.groupBy("kind").agg(F.count(F.lit(1)).alias("pets"))
    return top_k(counts, k, [F.col("pets").desc(), F.col("kind").asc_nulls_last()])


KIND_MIX_SQL = """
SELECT kind, count(*)::BIGINT AS pets FROM patients GROUP BY kind
ORDER BY pets DESC, kind ASC NULLS LAST LIMIT 5
"""


def common_adult_ages(spark: SparkSession, data_dir: str, kind: str = "Dog", min_age: int = 3,
                      k: int = 3) -> DataFrame:
    """Commonest ages of owned pets of one kind older than ``min_age``.

    Every owner row with the pet's owner code counts, so pets are counted per
    (owner code, age) first and then multiplied by the owner rows per code;
    a code that owns many pets is one row of that join.
    """
    t = ClinicTables(spark, data_dir)
    pets = (t.patients.filter((F.col("kind") == kind) & (F.col("age") > min_age))
            .groupBy("owner_id", "age").agg(F.count(F.lit(1)).alias("_pets")))
    owners = row_multiplicity(t.clinic_owners, "owner_id", "_owner_rows")
    counts = (pets.join(owners, "owner_id")
              .groupBy("age").agg(F.sum(F.col("_pets") * F.col("_owner_rows")).alias("dogs")))
    return top_k(counts, k, [F.col("dogs").desc(), F.col("age").asc_nulls_last()])


COMMON_ADULT_AGES_SQL = """
SELECT p.age, count(*)::BIGINT AS dogs FROM patients p JOIN clinic_owners o ON p.owner_id = o.owner_id
WHERE p.kind = 'Dog' AND p.age > 3 GROUP BY p.age ORDER BY dogs DESC, p.age LIMIT 3
"""


def oldest_of_kind(spark: SparkSession, data_dir: str, kind: str = "Dog") -> DataFrame:
    """Highest age of one kind as decimal(4,1); NULL when no such pet has an age."""
    pets = ClinicTables(spark, data_dir).patients
    return (pets.filter(F.col("kind") == kind)
            .agg(F.max("age").cast(T.DecimalType(4, 1)).alias("max_age")))


OLDEST_OF_KIND_SQL = "SELECT max(age)::DECIMAL(4,1) AS max_age FROM patients WHERE kind = 'Dog'"


def age_histogram(spark: SparkSession, data_dir: str, kind: str = "Dog", min_age: int = 0) -> DataFrame:
    """Pets of one kind per age from ``min_age`` up, youngest first."""
    pets = ClinicTables(spark, data_dir).patients
    return (pets.filter((F.col("kind") == kind) & (F.col("age") >= min_age))
            .groupBy("age").agg(F.count(F.lit(1)).alias("dogs"))
            .orderBy("age"))


AGE_HISTOGRAM_SQL = """
SELECT age, count(*)::BIGINT AS dogs FROM patients WHERE kind = 'Dog' AND age >= 0 GROUP BY age ORDER BY age
"""


def missing_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner rows whose email is NULL or empty; an email of spaces is kept out."""
    owners = ClinicTables(spark, data_dir).clinic_owners
    return owners.filter(F.col("email").isNull() | (F.col("email") == ""))


MISSING_EMAILS_SQL = "SELECT * FROM clinic_owners WHERE email IS NULL OR email = ''"


def contact_fallback(spark: SparkSession, data_dir: str, prompt: str = "Call to get email") -> DataFrame:
    """Email or a prompt (NULL only), and email-or-phone (NULL or empty email)."""
    owners = ClinicTables(spark, data_dir).clinic_owners
    return owners.select(
        "owner_id", "surname",
        F.coalesce(F.col("email"), F.lit(prompt)).alias("email_or_prompt"),
        F.coalesce(F.nullif(F.col("email"), F.lit("")), F.col("phone").cast("string")).alias("confirmation"))


CONTACT_FALLBACK_SQL = """
SELECT owner_id, surname, coalesce(email, 'Call to get email') AS email_or_prompt,
       coalesce(nullif(email, ''), CAST(phone AS VARCHAR)) AS confirmation FROM clinic_owners
"""


def contact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name and the one-line contact details (NULL if any part is NULL)."""
    owners = ClinicTables(spark, data_dir).clinic_owners
    return owners.select("owner_id", full_name().alias("full_name"), contact_details().alias("contact_details"))


CONTACT_CARDS_SQL = """
SELECT owner_id, name || ' ' || surname AS full_name,
       street_address || ', ' || city || ', ' || state || ', ' || CAST(phone AS VARCHAR) || ', ' || email
         AS contact_details
FROM clinic_owners
"""


def city_last_updated(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's owner rows with their last change stamp first.

    ``city`` defaults to the city with the most owner rows.
    """
    owners = ClinicTables(spark, data_dir).clinic_owners
    if city is None:
        city = most_common(owners, "city")
    return (owners.filter(F.col("city") == F.lit(city))
            .select(F.col("data_last_updated").alias("stamp"), *OWNER_COLUMNS))


CITY_LAST_UPDATED_SQL = """
SELECT data_last_updated AS stamp, * FROM clinic_owners WHERE city = {MOST_COMMON_CITY}
"""


# ---------------------------------------------------------------- visits

def busiest_quarters(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Calendar quarters with the most dated visits, all years pooled."""
    visits = ClinicTables(spark, data_dir).visit_log
    counts = (visits.filter(F.col("procedure_date").isNotNull())
              .groupBy(quarter("procedure_date").alias("quarter"))
              .agg(F.count(F.lit(1)).alias("visits")))
    return top_k(counts, k, [F.col("visits").desc(), F.col("quarter").asc()])


BUSIEST_QUARTERS_SQL = """
SELECT quarter(procedure_date)::INT AS quarter, count(*)::BIGINT AS visits FROM visit_log
WHERE procedure_date IS NOT NULL GROUP BY 1 ORDER BY visits DESC, quarter LIMIT 2
"""


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent share of rows per procedure type (integer division).

    The denominator counts rows with a type; it is one row, joined to the
    per-type counts as a broadcast.
    """
    visits = ClinicTables(spark, data_dir).visit_log.select("procedure_type")
    counts = visits.groupBy("procedure_type").agg(F.count(F.lit(1)).alias("_rows"))
    total = visits.agg(F.count("procedure_type").alias("_typed"))
    return (counts.crossJoin(F.broadcast(total))
            .select("procedure_type", int_div(F.col("_rows") * 100, F.col("_typed")).cast("long").alias("share")))


TYPE_SHARE_SQL = """
SELECT procedure_type, (count(*) * 100 // (SELECT count(procedure_type) FROM visit_log))::BIGINT AS share
FROM visit_log GROUP BY procedure_type
"""


def orphan_visits(spark: SparkSession, data_dir: str, note: str = "no pet row") -> DataFrame:
    """Distinct visit pet ids with no patient row (NULL once, if present)."""
    t = ClinicTables(spark, data_dir)
    return (t.visit_log.select("pet_id").subtract(t.patients.select("pet_id"))
            .withColumn("note", F.lit(note)))


ORPHAN_VISITS_SQL = """
SELECT pet_id, 'no pet row' AS note FROM (SELECT pet_id FROM visit_log EXCEPT SELECT pet_id FROM patients)
"""


# ---------------------------------------------------------------- priced visit reports

def revenue_rollup(spark: SparkSession, data_dir: str, min_age: int = 1, price_match: str = "subcode") -> DataFrame:
    """Revenue by (gender, kind, age), (gender, kind) and (gender), without a grand total.

    Visits are priced per pet without multiplying rows (see
    ``priced_visit_counts``); the grouping sets then run over one row per pet.
    """
    t = ClinicTables(spark, data_dir)
    per_pet = priced_visit_counts(t.visit_log, t.price_list, ["pet_id"], price_match)
    pets = t.patients.filter(F.col("age") > min_age).select("pet_id", "gender", "kind", "age")
    rows = per_pet.join(pets, "pet_id")
    return (rows.groupingSets([["gender", "kind", "age"], ["gender", "kind"], ["gender"]], "gender", "kind", "age")
            .agg(F.sum("cost").alias("total")))


REVENUE_ROLLUP_SQL = """
SELECT p.gender, p.kind, p.age, sum(pr.price)::BIGINT AS total
FROM patients p JOIN visit_log h ON p.pet_id = h.pet_id
JOIN price_list pr ON h.procedure_subcode = pr.procedure_subcode
WHERE p.age > 1
GROUP BY GROUPING SETS ((p.gender, p.kind, p.age), (p.gender, p.kind), (p.gender))
"""


def _top_procedures(spark, data_dir, k, price_match):
    t = ClinicTables(spark, data_dir)
    keys = ["procedure_type", "procedure_subcode"] if price_match == "full" else [
        "procedure_subcode" if price_match == "subcode" else "procedure_type"]
    dated = t.visit_log.groupBy(*keys).agg(F.count("procedure_date").alias("_dated"))
    entries = price_entries(t.price_list).select("procedure_subcode", "procedure_type", "description")
    joined = dated.join(entries, keys)
    counts = (joined.groupBy("procedure_subcode", "procedure_type", "description")
              .agg(F.sum("_dated").alias("visits")))
    return top_k(counts, k, [F.col("visits").desc(), *ascending(["procedure_subcode", "procedure_type",
                                                                 "description"])])


def top_procedures(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Most frequent price entries, visits matched by subcode alone (entries sharing a subcode tie)."""
    return _top_procedures(spark, data_dir, k, "subcode")


TOP_PROCEDURES_SQL = """
SELECT p.procedure_subcode, p.procedure_type, p.description, count(h.procedure_date)::BIGINT AS visits
FROM visit_log h JOIN price_list p ON h.procedure_subcode = p.procedure_subcode
GROUP BY 1, 2, 3 ORDER BY visits DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT 7
"""


def top_procedures_full_key(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Most frequent price entries, visits matched by the full (type, subcode) key."""
    return _top_procedures(spark, data_dir, k, "full")


TOP_PROCEDURES_FULL_KEY_SQL = """
SELECT p.procedure_subcode, p.procedure_type, p.description, count(h.procedure_date)::BIGINT AS visits
FROM visit_log h JOIN price_list p
  ON h.procedure_subcode = p.procedure_subcode AND h.procedure_type = p.procedure_type
GROUP BY 1, 2, 3 ORDER BY visits DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT 7
"""


def top_spenders(spark: SparkSession, data_dir: str, k: int = 3, price_match: str = "subcode") -> DataFrame:
    """Owner surnames that spent most.

    Visits are priced per pet without multiplying rows, summed per owner code
    (a partial aggregate, so an owner with many pets is one row), and only
    then joined to the owner rows, where each repeated owner row counts.
    """
    t = ClinicTables(spark, data_dir)
    per_pet = priced_visit_counts(t.visit_log, t.price_list, ["pet_id"], price_match)
    per_owner = (per_pet.join(t.patients.select("pet_id", "owner_id"), "pet_id")
                 .groupBy("owner_id")
                 .agg(F.sum("dated_visits").alias("_visits"), F.sum("cost").alias("_cost")))
    per_surname = (per_owner.join(t.clinic_owners.select("owner_id", "surname"), "owner_id")
                   .groupBy("surname")
                   .agg(F.sum("_visits").alias("visits"), F.sum("_cost").alias("cost")))
    return top_k(per_surname, k, [F.col("cost").desc_nulls_first(), F.col("surname").asc_nulls_last()])


TOP_SPENDERS_SQL = """
SELECT o.surname, count(h.procedure_date)::BIGINT AS visits, sum(pr.price)::BIGINT AS cost
FROM visit_log h JOIN price_list pr ON h.procedure_subcode = pr.procedure_subcode
JOIN patients p ON h.pet_id = p.pet_id JOIN clinic_owners o ON p.owner_id = o.owner_id
GROUP BY o.surname ORDER BY cost DESC NULLS FIRST, o.surname NULLS LAST LIMIT 3
"""


def _revenue_by_type(spark, data_dir, date_from, date_to, price_match):
    t = ClinicTables(spark, data_dir)
    keys = list(match_keys(half_key(price_match, "type")))
    per_key = (t.visit_log.filter(F.col("procedure_date").between(F.lit(date_from).cast("date"),
                                                                  F.lit(date_to).cast("date")))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")))
    entries = price_entries(t.price_list).select(*keys, "description", "price")
    return (per_key.join(entries, keys)
            .groupBy("procedure_type", "price", "description")
            .agg(F.sum("_rows").alias("visits"), F.sum(F.col("_rows") * F.col("price")).alias("total")))


def low_revenue_procedures(spark: SparkSession, data_dir: str, date_from: str = "2016-01-01",
                           date_to: str = "2016-12-30", cap: int = 1000, price_match: str = "type") -> DataFrame:
    """Price entries whose visit revenue in the period stays under ``cap``; type join."""
    groups = _revenue_by_type(spark, data_dir, date_from, date_to, price_match)
    return (groups.filter(F.col("visits") * F.col("price") < cap)
            .select("procedure_type", "description", "price", "visits", "total")
            .orderBy(F.col("total").desc_nulls_first(), *ascending(["procedure_type", "description"])))


LOW_REVENUE_PROCEDURES_SQL = """
SELECT h.procedure_type, p.description, p.price, count(*)::BIGINT AS visits, sum(p.price)::BIGINT AS total
FROM visit_log h JOIN price_list p ON h.procedure_type = p.procedure_type
WHERE h.procedure_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-30'
GROUP BY h.procedure_type, p.price, p.description HAVING count(*) * p.price < 1000
ORDER BY total DESC NULLS FIRST, 1 NULLS LAST, 2 NULLS LAST
"""


def high_revenue_procedures(spark: SparkSession, data_dir: str, date_from: str = "2016-01-01",
                            date_to: str = "2016-06-30", floor: int = 100000, price_match: str = "type") -> DataFrame:
    """Price entries whose visit revenue in the period exceeds ``floor``; type join."""
    groups = _revenue_by_type(spark, data_dir, date_from, date_to, price_match)
    return (groups.filter(F.col("total") > floor)
            .select("procedure_type", "description", "price", "visits", "total")
            .orderBy(F.col("total").desc_nulls_first(), *ascending(["procedure_type", "description"])))


HIGH_REVENUE_PROCEDURES_SQL = """
SELECT h.procedure_type, p.description, p.price, count(*)::BIGINT AS visits,
       (count(*) * p.price)::BIGINT AS total
FROM visit_log h JOIN price_list p ON h.procedure_type = p.procedure_type
WHERE h.procedure_date BETWEEN DATE '2016-01-01' AND DATE '2016-06-30'
GROUP BY h.procedure_type, p.price, p.description HAVING count(*) * p.price > 100000
ORDER BY total DESC NULLS FIRST, 1 NULLS LAST, 2 NULLS LAST
"""


def frequent_patients(spark: SparkSession, data_dir: str, k: int = 3, price_match: str = "subcode") -> DataFrame:
    """Most frequent (pet, subcode) pairs among visits priced by subcode."""
    t = ClinicTables(spark, data_dir)
    keys = list(match_keys(half_key(price_match, "subcode")))
    dated = t.visit_log.groupBy("pet_id", *keys).agg(F.count("procedure_date").alias("_dated"))
    entries = price_summary(t.price_list, price_match).select(*keys, "entries")
    pairs = dated.join(entries, keys).select(
        "pet_id", "procedure_subcode", (F.col("_dated") * F.col("entries")).alias("_visits"))
    groups = (pairs.join(t.patients.select("pet_id", "name", "kind", "age"), "pet_id")
              .groupBy("pet_id", "name", "kind", "age", "procedure_subcode")
              .agg(F.sum("_visits").alias("visits")))
    return top_k(groups.select("pet_id", "name", "kind", "age", "procedure_subcode", "visits"), k,
                 [F.col("visits").desc(), *ascending(["pet_id", "procedure_subcode", "name", "kind", "age"])])


FREQUENT_PATIENTS_SQL = """
SELECT p.pet_id, p.name, p.kind, p.age, pr.procedure_subcode, count(h.procedure_date)::BIGINT AS visits
FROM visit_log h JOIN price_list pr ON h.procedure_subcode = pr.procedure_subcode
JOIN patients p ON h.pet_id = p.pet_id
GROUP BY 1, 2, 3, 4, 5 ORDER BY visits DESC, 1, 5 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST LIMIT 3
"""


# Visit rows that one task joins to its pets and prices.
VISITS_PER_TASK = 500_000


def city_visit_costs(spark: SparkSession, data_dir: str, city: str | None = None,
                     price_match: str = "subcode") -> DataFrame:
    """Visit counts and costs of one city's pets per pet, date and price (not output).

    ``city`` defaults to the city with the most owner rows. Visits of pets in
    scope are counted per (pet, date, subcode) before the price fan-out. Each
    count meets all prices of its subcode, so the visits are dealt by pet to as
    many tasks as their number asks for: a task's memory does not grow with them.
    """
    t = ClinicTables(spark, data_dir)
    owners = t.clinic_owners
    if city is None:
        city = most_common(owners, "city")
    city_codes = owners.filter(F.col("city") == F.lit(city)).select("owner_id")
    in_scope = t.patients.join(city_codes, "owner_id", "left_semi").select("pet_id")
    # A repeated pet code counts a visit once per row, so the rows are counted and the visits joined once.
    pets = (t.patients.join(in_scope, "pet_id", "left_semi")
            .groupBy("pet_id", "name").agg(F.count(F.lit(1)).alias("_pets")))
    keys = list(match_keys(half_key(price_match, "subcode")))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), t.visit_log.count() // VISITS_PER_TASK + 1)
    visits = (t.visit_log.select("pet_id", "procedure_date", *keys).filter("pet_id IS NOT NULL")
              .repartition(tasks, "pet_id").join(pets, "pet_id")
              .groupBy("pet_id", "name", "procedure_date", *keys)
              .agg(F.sum("_pets").alias("_rows"),
                   F.sum(F.when(F.col("procedure_date").isNotNull(), F.col("_pets")).otherwise(0)).alias("_dated")))
    entries = price_entries(t.price_list).select(*keys, "price")
    groups = (visits.join(entries, keys)
              .groupBy("pet_id", "name", "price", "procedure_date")
              .agg(F.sum("_dated").alias("visits"), F.sum(F.col("_rows") * F.col("price")).alias("cost")))
    return (groups.select("pet_id", "name", "procedure_date", "visits", "cost", "price")
            .orderBy(F.col("cost").desc_nulls_first(), *ascending(["pet_id", "procedure_date", "price", "name"]))
            .drop("price"))


CITY_VISIT_COSTS_SQL = """
SELECT h.pet_id, p.name, h.procedure_date, count(h.procedure_date)::BIGINT AS visits,
       sum(pr.price)::BIGINT AS cost
FROM visit_log h JOIN patients p ON h.pet_id = p.pet_id
JOIN price_list pr ON h.procedure_subcode = pr.procedure_subcode
WHERE h.pet_id IN (SELECT pet_id FROM patients WHERE owner_id IN
                   (SELECT owner_id FROM clinic_owners WHERE city = {MOST_COMMON_CITY}))
GROUP BY h.pet_id, p.name, pr.price, h.procedure_date
ORDER BY cost DESC NULLS FIRST
"""


def pet_visit_costs(spark: SparkSession, data_dir: str, pet_id: int | None = None,
                    price_match: str = "subcode") -> DataFrame:
    """Cost of each distinct visit row of one pet; repeated rows merge and add up.

    ``pet_id`` defaults to the pet with the most visit rows.
    """
    t = ClinicTables(spark, data_dir)
    if pet_id is None:
        pet_id = busiest_pet(t.visit_log)
    keys = ["pet_id", "procedure_date", "procedure_type", "procedure_subcode", "vet_id"]
    visits = (t.visit_log.filter(F.col("pet_id") == F.lit(pet_id))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")))
    join_keys = list(match_keys(half_key(price_match, "subcode")))
    summary = price_summary(t.price_list, price_match).select(*join_keys, "price_sum")
    return (visits.join(summary, join_keys)
            .groupBy(*keys).agg(F.sum(F.col("_rows") * F.col("price_sum")).alias("cost")))


PET_VISIT_COSTS_SQL = """
SELECT h.pet_id, h.procedure_date, h.procedure_type, h.procedure_subcode, h.vet_id, sum(p.price)::BIGINT AS cost
FROM visit_log h JOIN price_list p ON h.procedure_subcode = p.procedure_subcode
WHERE h.pet_id = {BUSIEST_PET}
GROUP BY 1, 2, 3, 4, 5
"""


def _treatment_rows(visits: DataFrame, entries: DataFrame, price_match: str) -> DataFrame:
    keys = list(match_keys(half_key(price_match, "type")))
    return (visits.select("pet_id", "procedure_type", "procedure_subcode", "procedure_date")
            .join(entries.select(*keys, "description", "price"), keys)
            .select("price", "pet_id", "procedure_subcode", "description", "procedure_date"))


def _treatment_order():
    return [F.col("price").desc_nulls_first(),
            *ascending(["pet_id", "procedure_subcode", "description", "procedure_date"])]


def pet_priciest_treatments(spark: SparkSession, data_dir: str, pet_id: int | None = None,
                            k: int = 10, price_match: str = "type") -> DataFrame:
    """Highest-priced entries matched to one pet's visits by type alone.

    ``pet_id`` defaults to the pet with the most visit rows.
    """
    t = ClinicTables(spark, data_dir)
    if pet_id is None:
        pet_id = busiest_pet(t.visit_log)
    rows = _treatment_rows(t.visit_log.filter(F.col("pet_id") == F.lit(pet_id)), price_entries(t.price_list),
                           price_match)
    return top_k(rows, k, _treatment_order())


PET_PRICIEST_TREATMENTS_SQL = """
SELECT p.price, h.pet_id, h.procedure_subcode, p.description, h.procedure_date
FROM visit_log h JOIN price_list p ON h.procedure_type = p.procedure_type
WHERE h.pet_id = {BUSIEST_PET}
ORDER BY 1 DESC NULLS FIRST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST LIMIT 10
"""


def treatments_by_description(spark: SparkSession, data_dir: str, description: str = "Rabies",
                              k: int = 4, price_match: str = "type") -> DataFrame:
    """Highest-priced visit rows for entries with one description, matched by type.

    The join can be as large as a whole procedure type's visits; the top-k
    keeps only ``k`` rows per partition before the final merge.
    """
    t = ClinicTables(spark, data_dir)
    entries = price_entries(t.price_list, F.col("description") == description)
    return top_k(_treatment_rows(t.visit_log, entries, price_match), k, _treatment_order())


TREATMENTS_BY_DESCRIPTION_SQL = """
SELECT p.price, h.pet_id, h.procedure_subcode, p.description, h.procedure_date
FROM visit_log h JOIN price_list p ON h.procedure_type = p.procedure_type
WHERE p.description = 'Rabies'
ORDER BY 1 DESC NULLS FIRST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST LIMIT 4
"""


def pet_most_expensive(spark: SparkSession, data_dir: str, price_match: str = "type") -> DataFrame:
    """For every pet, the highest list price in any procedure type it has had.

    All pets in one pass: visits meet the per-type maximum (one row per type,
    broadcast), then one partially aggregated maximum per pet; pets
    without visits get NULL through a left join.
    """
    t = ClinicTables(spark, data_dir)
    keys = list(match_keys(half_key(price_match, "type")))
    type_max = checked_broadcast(t.price_list.groupBy(*keys).agg(F.max("price").alias("_max")))
    per_pet = (t.visit_log.select("pet_id", *keys).join(type_max, keys)
               .groupBy("pet_id").agg(F.max("_max").alias("max_price")))
    return t.patients.select("pet_id").distinct().join(per_pet, "pet_id", "left")


PET_MOST_EXPENSIVE_SQL = """
SELECT p.pet_id, (SELECT max(pr.price) FROM price_list pr WHERE pr.procedure_type IN
                  (SELECT h.procedure_type FROM visit_log h WHERE h.pet_id = p.pet_id)) AS max_price
FROM (SELECT DISTINCT pet_id FROM patients) p
"""


def vaccination_recall(spark: SparkSession, data_dir: str, kind: str = "Dog",
                       description: str = "Rabies", price_match: str = "subcode") -> DataFrame:
    """Dogs given the rabies shot, one row per (pet, date), due again a year later.

    A visit qualifies by its subcode alone, whatever its type, as in the
    clinic's recall table.
    """
    t = ClinicTables(spark, data_dir)
    return recall_rows(t.visit_log, t.patients, t.price_list, kind, description, price_match)


def recall_rows(visits: DataFrame, patients: DataFrame, prices: DataFrame, kind: str = "Dog",
                description: str = "Rabies", price_match: str = "subcode") -> DataFrame:
    """Recall rows from visits: semi join on the rabies subcodes, then the pet's kind."""
    keys = list(match_keys(half_key(price_match, "subcode")))
    subcodes = checked_broadcast(prices.filter(F.col("description") == description).select(*keys).distinct())
    shots = (visits.join(subcodes, keys, "left_semi")
             .select("pet_id", "procedure_date").distinct())
    dogs = patients.filter(F.col("kind") == kind).select("pet_id", "kind").dropDuplicates(["pet_id"])
    return (shots.join(dogs, "pet_id")
            .select("pet_id", "procedure_date", "kind", add_years("procedure_date").alias("next_visit")))


VACCINATION_RECALL_SQL = """
SELECT DISTINCT h.pet_id, h.procedure_date, p.kind,
       CAST(h.procedure_date + INTERVAL 1 YEAR AS DATE) AS next_visit
FROM visit_log h JOIN patients p ON h.pet_id = p.pet_id
WHERE p.kind = 'Dog' AND h.procedure_subcode IN (SELECT procedure_subcode FROM price_list WHERE description = 'Rabies')
"""


def owner_billing_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, billed cost and unpriced visits per owner code, pricing by the full key.

    A visit is unpriced when no entry matches its (type, subcode) or the
    entry has no price.
    """
    t = ClinicTables(spark, data_dir)
    keys = ["procedure_type", "procedure_subcode"]
    per_pet = (t.visit_log.select("pet_id", *keys).join(price_summary(t.price_list, "full"), keys, "left")
               .groupBy("pet_id").agg(F.count(F.lit(1)).alias("_visits"), F.sum("price_sum").alias("_cost"),
                                      F.count_if(F.col("price_sum").isNull()).alias("_unpriced")))
    codes = t.clinic_owners.select("owner_id").distinct()
    return (per_pet.join(t.patients.select("pet_id", "owner_id"), "pet_id")
            .groupBy("owner_id")
            .agg(F.sum("_visits").alias("visits"), F.sum("_cost").alias("cost"),
                 F.sum("_unpriced").alias("unpriced"))
            .join(codes, "owner_id", "left_semi"))


OWNER_BILLING_FULL_KEY_SQL = """
SELECT p.owner_id, count(*)::BIGINT AS visits, sum(pr.price)::BIGINT AS cost,
       count(*) FILTER (WHERE pr.price IS NULL)::BIGINT AS unpriced
FROM visit_log h JOIN patients p ON h.pet_id = p.pet_id
LEFT JOIN price_list pr ON h.procedure_type = pr.procedure_type AND h.procedure_subcode = pr.procedure_subcode
WHERE p.owner_id IN (SELECT owner_id FROM clinic_owners)
GROUP BY p.owner_id
"""


# ---------------------------------------------------------------- price list

def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's band: inexpensive, mid-range, premium; NULL price gives NULL."""
    prices = ClinicTables(spark, data_dir).price_list
    return prices.select("procedure_id", "procedure_type", "price", price_band("price").alias("band"))


PRICE_BANDS_SQL = """
SELECT procedure_id, procedure_type, price,
       CASE WHEN price < 25 THEN 'inexpensive' WHEN price >= 25 AND price <= 100 THEN 'mid-range'
            WHEN price > 100 THEN 'premium' END AS band
FROM price_list
"""


def price_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry with the category function's label; NULL price is inexpensive."""
    prices = ClinicTables(spark, data_dir).price_list
    return prices.select(price_category("price").alias("category"), "procedure_id", "procedure_type",
                         "procedure_subcode", "description", "price")


PRICE_CATEGORY_LABELS_SQL = """
SELECT CASE WHEN price > 100 THEN 'premium' WHEN price >= 25 THEN 'mid-range' ELSE 'inexpensive' END
         AS category, procedure_id, procedure_type, procedure_subcode, description, price
FROM price_list
"""


def priciest_procedure(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The (subcode, description) pairs with the highest price; an all-NULL group leads."""
    prices = ClinicTables(spark, data_dir).price_list
    groups = prices.groupBy("procedure_subcode", "description").agg(F.max("price").alias("max_price"))
    return top_k(groups, k, [F.col("max_price").desc_nulls_first(),
                             *ascending(["procedure_subcode", "description"])])


PRICIEST_PROCEDURE_SQL = """
SELECT procedure_subcode, description, max(price) AS max_price FROM price_list GROUP BY 1, 2
ORDER BY max_price DESC NULLS FIRST, 1 NULLS LAST, 2 NULLS LAST LIMIT 1
"""


def avg_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean price per type rounded half away from zero, highest first."""
    prices = ClinicTables(spark, data_dir).price_list
    means = prices.groupBy("procedure_type").agg(
        round_half_away(F.avg(F.col("price").cast(T.DecimalType(10, 0)))).cast("int").alias("avg_price"))
    return means.orderBy(F.col("avg_price").desc_nulls_first(), F.col("procedure_type").asc_nulls_last())


AVG_PRICE_BY_TYPE_SQL = """
SELECT procedure_type, round(avg(CAST(price AS DECIMAL(18,0))))::INT AS avg_price FROM price_list
GROUP BY 1 ORDER BY avg_price DESC NULLS FIRST, 1 NULLS LAST
"""


def gross_price_list(spark: SparkSession, data_dir: str, percent: int = 123) -> DataFrame:
    """Price list with the tax-inclusive price, rounded half away from zero."""
    prices = ClinicTables(spark, data_dir).price_list
    return prices.select("procedure_id", "procedure_subcode", "procedure_type", "description", "price",
                         gross_price("price", percent).alias("gross"))


GROSS_PRICE_LIST_SQL = """
SELECT procedure_id, procedure_subcode, procedure_type, description, price,
       round(CAST(price AS DECIMAL(18,0)) * 123 / 100)::INT AS gross
FROM price_list
"""


# ---------------------------------------------------------------- staff

def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat staff list read from the nested columns (nested fields are pruned in the scan)."""
    vets = ClinicTables(spark, data_dir).vet_staff
    return vets.select("vet_id", F.col("name.surname").alias("surname"), F.col("address.city").alias("city"),
                       F.col("specialisation.surgery").alias("surgery"), "salary_fixed", "overhours")


STAFF_DIRECTORY_SQL = """
SELECT vet_id, name.surname AS surname, address.city AS city, specialisation.surgery AS surgery,
       salary_fixed, overhours FROM vet_staff
"""


def surgeon_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed salary plus overtime for every surgeon, highest first."""
    vets = ClinicTables(spark, data_dir).vet_staff
    return (vets.filter(F.col("specialisation.surgery") == "yes")
            .select("vet_id", F.col("name.surname").alias("surname"),
                    F.col("specialisation.surgery").alias("surgery"), "salary_fixed",
                    total_pay().cast(T.DecimalType(13, 1)).alias("total"))
            .orderBy(F.col("total").desc_nulls_first(), F.col("vet_id").asc_nulls_last()))


SURGEON_PAY_SQL = """
SELECT vet_id, name.surname AS surname, specialisation.surgery AS surgery, salary_fixed,
       CAST(salary_fixed + overhours_rate * overhours AS DECIMAL(13,1)) AS total
FROM vet_staff WHERE specialisation.surgery = 'yes' ORDER BY total DESC NULLS FIRST, vet_id
"""


def rounded_mean(pay: Column) -> Column:
    """The mean of values with one decimal, rounded once, half away from zero.

    Computed on integers, since Spark's mean of decimals is itself rounded.
    """
    tenths, rows = F.sum((pay * 10).cast("long")), F.count(pay)
    return F.when(rows > 0, F.signum(tenths.cast("double")).cast("long")
                  * int_div(F.abs(tenths) * 2 + rows * 10, F.nullif(rows * 20, F.lit(0))))


def payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, overtime counts and min, max and rounded mean total pay, in one pass."""
    vets = ClinicTables(spark, data_dir).vet_staff
    pay = total_pay()
    return vets.agg(
        F.count("vet_id").alias("staff"),
        F.count_if(F.col("overhours") == 0).alias("fixed_only"),
        F.count_if(F.col("overhours") != 0).alias("with_overhours"),
        F.min(pay).cast(T.DecimalType(13, 1)).alias("min_total"),
        F.max(pay).cast(T.DecimalType(13, 1)).alias("max_total"),
        rounded_mean(pay).cast(T.DecimalType(13, 0)).alias("avg_total"))


PAYROLL_SUMMARY_SQL = """
SELECT count(vet_id)::BIGINT AS staff, count(*) FILTER (WHERE overhours = 0)::BIGINT AS fixed_only,
       count(*) FILTER (WHERE overhours <> 0)::BIGINT AS with_overhours,
       CAST(min(salary_fixed + overhours * overhours_rate) AS DECIMAL(13,1)) AS min_total,
       CAST(max(salary_fixed + overhours * overhours_rate) AS DECIMAL(13,1)) AS max_total,
       CAST(round(avg(CAST(salary_fixed + overhours * overhours_rate AS DECIMAL(18,1)))) AS DECIMAL(13,0))
         AS avg_total
FROM vet_staff
"""


def salary_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative rank of each fixed salary, NULL salaries ranked last.

    Uses a range-partitioned ranking over distinct salaries rather than a
    window without partitions, which would run in a single task.
    """
    vets = ClinicTables(spark, data_dir).vet_staff.select("vet_id", "salary_fixed")
    return percent_rank(vets, "salary_fixed").select("vet_id", "salary_fixed", "percent_rank")


SALARY_PERCENTILE_SQL = """
SELECT vet_id, salary_fixed, percent_rank() OVER (ORDER BY salary_fixed ASC NULLS LAST) AS percent_rank
FROM vet_staff
"""


def max_contract_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest fixed salary over all staff."""
    return highest_salary(ClinicTables(spark, data_dir).vet_staff)


MAX_CONTRACT_SALARY_SQL = "SELECT max(salary_fixed) AS max_salary FROM vet_staff"


def vet_productivity(spark: SparkSession, data_dir: str, floor: int = 365, week_hours: int = 40) -> DataFrame:
    """Hours, visits, truncated visits per hour and rounded pay per hour for busy vets.

    Visits are counted per vet before the join, so the head vet's share of
    all visits is one partial aggregate, not one task's input.
    """
    t = ClinicTables(spark, data_dir)
    per_vet = t.visit_log.groupBy("vet_id").agg(F.count("procedure_date").alias("_visits"))
    vets = t.vet_staff.select("vet_id", F.col("name.surname").alias("surname"), "overhours", "salary_fixed",
                              "overhours_rate")
    groups = (vets.join(per_vet, "vet_id")
              .groupBy("surname", "overhours", "salary_fixed", "overhours_rate")
              .agg(F.sum("_visits").alias("visits"))
              .filter(F.col("visits") > floor))
    hours = F.col("overhours") + F.lit(week_hours)
    return groups.select(
        "surname", "overhours_rate", hours.alias("hours"), "visits",
        int_div(F.col("visits"), hours).cast("long").alias("per_hour"),
        round_half_away(F.col("salary_fixed") / F.lit(week_hours)).cast(T.DecimalType(10, 0)).alias("fixed_per_hour"),
        round_half_away(total_pay() / hours).cast(T.DecimalType(10, 0)).alias("total_per_hour"))


VET_PRODUCTIVITY_SQL = """
SELECT v.name.surname AS surname, v.overhours_rate, (v.overhours + 40)::INT AS hours,
       count(h.procedure_date)::BIGINT AS visits, (count(h.procedure_date) // (v.overhours + 40))::BIGINT AS per_hour,
       CAST(round(CAST(v.salary_fixed AS DECIMAL(18,4)) / 40) AS DECIMAL(10,0)) AS fixed_per_hour,
       CAST(round(CAST(v.salary_fixed + v.overhours * v.overhours_rate AS DECIMAL(18,4)) / (v.overhours + 40))
            AS DECIMAL(10,0)) AS total_per_hour
FROM vet_staff v JOIN visit_log h ON v.vet_id = h.vet_id
GROUP BY v.name.surname, v.overhours, v.salary_fixed, v.overhours_rate
HAVING count(h.procedure_date) > 365
"""


# ---------------------------------------------------------------- trends

def revenue_by_year_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, priced visits and revenue per calendar year and procedure type, priced by the full key.

    Visits are counted per (year, type, subcode) first, so the price summary
    (one row per full key, broadcast behind a size check) meets aggregated rows.
    """
    t = ClinicTables(spark, data_dir)
    keys = ["procedure_type", "procedure_subcode"]
    counted = (t.visit_log.filter(F.col("procedure_date").isNotNull())
               .groupBy(F.year("procedure_date").alias("year"), *keys)
               .agg(F.count(F.lit(1)).alias("_rows")))
    priced = counted.join(price_summary(t.price_list, "full"), keys, "left")
    return (priced.groupBy("year", "procedure_type")
            .agg(F.sum("_rows").alias("visits"),
                 F.sum(F.when(F.col("price_sum").isNotNull(), F.col("_rows")).otherwise(F.lit(0))).alias("priced_visits"),
                 F.sum(F.col("_rows") * F.col("price_sum")).alias("revenue"))
            .orderBy("year", F.col("procedure_type").asc_nulls_last()))


REVENUE_BY_YEAR_FULL_KEY_SQL = """
SELECT CAST(year(h.procedure_date) AS INT) AS year, h.procedure_type, count(*)::BIGINT AS visits,
       count(p.price)::BIGINT AS priced_visits, sum(p.price)::BIGINT AS revenue
FROM visit_log h LEFT JOIN price_list p
  ON h.procedure_type = p.procedure_type AND h.procedure_subcode = p.procedure_subcode
WHERE h.procedure_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def vet_quarterly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated visits per vet and calendar quarter, with the visits that fell to the
    head vet only because none was recorded; vets without staff rows are kept."""
    visits = ClinicTables(spark, data_dir).visit_log.filter(F.col("procedure_date").isNotNull())
    vet = F.coalesce(F.col("vet_id"), F.lit(1).cast("long"))
    return (visits.groupBy(vet.alias("vet_id"), F.year("procedure_date").alias("year"),
                           quarter("procedure_date").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("vet_id").isNull()).alias("defaulted"))
            .orderBy("vet_id", "year", "quarter"))


VET_QUARTERLY_WORKLOAD_SQL = """
SELECT coalesce(vet_id, 1) AS vet_id, CAST(year(procedure_date) AS INT) AS year,
       CAST(quarter(procedure_date) AS INT) AS quarter, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE vet_id IS NULL)::BIGINT AS defaulted
FROM visit_log WHERE procedure_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def repeat_visit_rate(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """Per kind: pets with visits, pets that came back within ``within_days`` of an
    earlier visit, and their whole-percent share (integer division).

    Visits are first reduced to distinct (pet, date) pairs with a partial
    aggregate. The per-pet window then runs over at most one row per day of
    the visit history, however many visits a pet has, so a busy pet cannot
    overload its task.
    """
    t = ClinicTables(spark, data_dir)
    days = (t.visit_log.filter(F.col("pet_id").isNotNull() & F.col("procedure_date").isNotNull())
            .select("pet_id", "procedure_date").distinct())
    gap = F.datediff("procedure_date", F.lag("procedure_date").over(Window.partitionBy("pet_id")
                                                                    .orderBy("procedure_date")))
    per_pet = (days.withColumn("_gap", gap).groupBy("pet_id")
               .agg(F.max(F.coalesce(F.col("_gap") <= within_days, F.lit(False)).cast("int")).alias("_back")))
    pets = t.patients.select("pet_id", "kind")
    return (per_pet.join(pets, "pet_id")
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("pets"), F.sum("_back").cast("long").alias("returning"))
            .withColumn("share", int_div(F.col("returning") * 100, F.col("pets")).cast("long"))
            .orderBy(F.col("kind").asc_nulls_last()))


REPEAT_VISIT_RATE_SQL = """
WITH d AS (SELECT DISTINCT pet_id, procedure_date FROM visit_log
           WHERE pet_id IS NOT NULL AND procedure_date IS NOT NULL),
g AS (SELECT pet_id, procedure_date - lag(procedure_date) OVER (PARTITION BY pet_id ORDER BY procedure_date) AS gap
      FROM d),
b AS (SELECT pet_id, max(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS back FROM g GROUP BY pet_id)
SELECT p.kind, count(*)::BIGINT AS pets, sum(b.back)::BIGINT AS returning, (sum(b.back) * 100 // count(*))::BIGINT AS share
FROM b JOIN patients p ON b.pet_id = p.pet_id GROUP BY p.kind ORDER BY p.kind NULLS LAST
"""
