"""The pets overview: adult pets' priced procedures with owner and vet.

``pets_overview`` is the full join, registered as a temporary view that
re-reads the tables on every use. The reports over it that only need counts
or sums do not materialise it: one overview row exists per (visit, owner row
with the pet's code, price entry with the visit's subcode and a price above
the floor, vet row with the visit's vet), so they multiply per-key counts
instead, which keeps every intermediate at the size of the aggregated visits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.joins import (checked_broadcast, half_key, match_keys, price_entries, price_summary,
                                       row_multiplicity)
from pawledger.plans.params import busiest_pet
from pawledger.sources.tables import ClinicTables, table_path

VIEW_NAME = "pets_overview"
MIN_AGE = 2
PRICE_ABOVE = 50
OVERVIEW_TABLES = ("patients", "clinic_owners", "visit_log", "price_list", "vet_staff")


def overview_rows(t: ClinicTables, min_age: int = MIN_AGE, price_above: int = PRICE_ABOVE,
                  price_match: str = "subcode") -> DataFrame:
    """The overview as a DataFrame: one row per joined combination, repeats kept."""
    keys = list(match_keys(half_key(price_match, "subcode")))
    pets = (t.patients.filter(F.col("age") >= min_age)
            .select("pet_id", F.col("name").alias("pet_name"), "kind", "owner_id"))
    owners = t.clinic_owners.select("owner_id", F.col("name").alias("owner_name"),
                                    F.col("surname").alias("owner_surname"))
    visits = t.visit_log.select("pet_id", "procedure_date", "procedure_type", "procedure_subcode", "vet_id")
    prices = price_entries(t.price_list, F.col("price") > price_above).select(*keys, "price", "description")
    vets = checked_broadcast(t.vet_staff.select(
        "vet_id", F.col("name.first_name").alias("vet_first_name"), F.col("name.midname").alias("vet_midname"),
        F.col("name.surname").alias("vet_surname")))
    # The price join multiplies rows (one per entry sharing the subcode), so it
    # comes last, as a map-side broadcast, and pets meet their owners before
    # their visits, so visits are shuffled once at most, by pet.
    return (visits.join(vets, "vet_id")
            .join(pets.join(owners, "owner_id"), "pet_id")
            .join(prices, keys)
            .select("pet_id", "pet_name", "kind", "owner_id", "owner_name", "owner_surname", "procedure_date",
                    "procedure_type", "price", "description", "vet_first_name", "vet_midname", "vet_surname"))


def overview_query(source: Mapping[str, str], keys: Iterable[str]) -> str:
    """The overview as SQL text over the given table expressions.

    It names no join strategy: which sides are small enough to broadcast is
    decided anew whenever the view is read.
    """
    return f"""
SELECT p.pet_id, p.pet_name, p.kind, p.owner_id, p.owner_name, p.owner_surname,
       h.procedure_date, h.procedure_type, pr.price, pr.description,
       v.name.first_name AS vet_first_name, v.name.midname AS vet_midname, v.name.surname AS vet_surname
FROM {source['visit_log']} h
JOIN {source['vet_staff']} v ON h.vet_id = v.vet_id
JOIN (SELECT p.pet_id, p.name AS pet_name, p.kind, o.owner_id, o.name AS owner_name, o.surname AS owner_surname
      FROM {source['patients']} p JOIN {source['clinic_owners']} o ON p.owner_id = o.owner_id
      WHERE p.age >= {MIN_AGE}) p ON h.pet_id = p.pet_id
JOIN {source['price_list']} pr ON {' AND '.join(f'h.{k} = pr.{k}' for k in keys)}
WHERE pr.price > {PRICE_ABOVE}"""


def pets_overview(spark: SparkSession, data_dir: str, price_match: str = "subcode") -> DataFrame:
    """Register the overview as a temporary view and return it.

    The view is SQL text over the tables' paths, which Spark lists anew on every
    use, so it also sees files that arrive later.
    """
    paths = {name: f"parquet.`{table_path(data_dir, name)}`" for name in OVERVIEW_TABLES}
    query = overview_query(paths, match_keys(half_key(price_match, "subcode")))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {VIEW_NAME} AS {query}")
    return spark.table(VIEW_NAME)


PETS_OVERVIEW_SQL = """
SELECT p.pet_id, p.name AS pet_name, p.kind, o.owner_id, o.name AS owner_name, o.surname AS owner_surname,
       h.procedure_date, h.procedure_type, pr.price, pr.description,
       v.name.first_name AS vet_first_name, v.name.midname AS vet_midname, v.name.surname AS vet_surname
FROM patients p JOIN clinic_owners o ON p.owner_id = o.owner_id
JOIN visit_log h ON p.pet_id = h.pet_id
JOIN price_list pr ON h.procedure_subcode = pr.procedure_subcode
JOIN vet_staff v ON h.vet_id = v.vet_id
WHERE p.age >= 2 AND pr.price > 50
"""


def _overview_totals(t: ClinicTables, pets: DataFrame, visits: DataFrame) -> DataFrame:
    """Overview row count, dated row count and price sum per owner code of ``pets``.

    Each visit meets one price-summary row (entries above the price floor and
    their price sum) and one vet-count row in map-side joins, is summed per pet
    and per owner code, and is multiplied by the owner rows per code last.
    """
    prices = price_summary(t.price_list, "subcode", F.col("price") > PRICE_ABOVE)
    vets = checked_broadcast(row_multiplicity(t.vet_staff, "vet_id", "_vet_rows"))
    times = F.col("entries") * F.col("_vet_rows")
    per_pet = (visits.join(prices, "procedure_subcode").join(vets, "vet_id")
               .groupBy("pet_id")
               .agg(F.sum(times).alias("_rows"),
                    F.sum(F.when(F.col("procedure_date").isNotNull(), times).otherwise(F.lit(0))).alias("_dated"),
                    F.sum(F.col("price_sum") * F.col("_vet_rows")).alias("_cost")))
    per_owner = (per_pet.join(pets.select("pet_id", "owner_id"), "pet_id")
                 .groupBy("owner_id")
                 .agg(F.sum("_rows").alias("_rows"), F.sum("_dated").alias("_dated"),
                      F.sum("_cost").alias("_cost")))
    owners = row_multiplicity(t.clinic_owners, "owner_id", "_owner_rows")
    return per_owner.join(owners, "owner_id").select(
        "owner_id", (F.col("_rows") * F.col("_owner_rows")).alias("rows"),
        (F.col("_dated") * F.col("_owner_rows")).alias("dated"),
        (F.col("_cost") * F.col("_owner_rows")).alias("cost"))


def overview_kind_cost(spark: SparkSession, data_dir: str, kind: str = "Dog") -> DataFrame:
    """Total overview cost for one kind; NULL when the kind has no overview rows."""
    t = ClinicTables(spark, data_dir)
    pets = t.patients.filter((F.col("age") >= MIN_AGE) & (F.col("kind") == kind))
    visits = t.visit_log.join(pets.select("pet_id"), "pet_id", "left_semi")
    return _overview_totals(t, pets, visits).agg(F.sum("cost").alias("cost"))


OVERVIEW_KIND_COST_SQL = f"SELECT sum(price)::BIGINT AS cost FROM ({PETS_OVERVIEW_SQL}) WHERE kind = 'Dog'"


def overview_period_count(spark: SparkSession, data_dir: str, date_from: str = "2016-06-01",
                          date_to: str = "2016-09-01") -> DataFrame:
    """Number of overview rows dated in the period, both ends included."""
    t = ClinicTables(spark, data_dir)
    pets = t.patients.filter(F.col("age") >= MIN_AGE)
    visits = t.visit_log.filter(F.col("procedure_date").between(F.lit(date_from).cast("date"),
                                                                F.lit(date_to).cast("date")))
    return (_overview_totals(t, pets, visits)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")))


OVERVIEW_PERIOD_COUNT_SQL = (f"SELECT count(*)::BIGINT AS rows FROM ({PETS_OVERVIEW_SQL}) "
                             "WHERE procedure_date BETWEEN DATE '2016-06-01' AND DATE '2016-09-01'")


def overview_by_vet(spark: SparkSession, data_dir: str, pet_id: int | None = None) -> DataFrame:
    """One pet's procedure count and cost per vet (whole name), from the overview.

    ``pet_id`` defaults to the adult pet with the most visit rows. The pet
    filter reaches the visit and patient scans.
    """
    t = ClinicTables(spark, data_dir)
    if pet_id is None:
        pet_id = busiest_pet(t.visit_log, t.patients, MIN_AGE)
    rows = overview_rows(t).filter(F.col("pet_id") == F.lit(pet_id))
    return (rows.groupBy("vet_first_name", "vet_midname", "vet_surname", "pet_name")
            .agg(F.count("procedure_date").alias("procedures"), F.sum("price").alias("cost"))
            .select("pet_name", "procedures", "cost", "vet_first_name", "vet_midname", "vet_surname"))


OVERVIEW_BY_VET_SQL = """
SELECT pet_name, count(procedure_date)::BIGINT AS procedures, sum(price)::BIGINT AS cost,
       vet_first_name, vet_midname, vet_surname
FROM ({PETS_OVERVIEW}) WHERE pet_id = {BUSIEST_ADULT_PET}
GROUP BY vet_first_name, vet_midname, vet_surname, pet_name
""".replace("{PETS_OVERVIEW}", PETS_OVERVIEW_SQL)


def overview_owner_pet(spark: SparkSession, data_dir: str, owner_id: str | None = None) -> DataFrame:
    """Any one pet name of an owner's overview rows (no row when there are none).

    ``owner_id`` defaults to the owner of the adult pet with the most visits.
    """
    t = ClinicTables(spark, data_dir)
    if owner_id is None:
        pet = busiest_pet(t.visit_log, t.patients, MIN_AGE)
        row = t.patients.filter(F.col("pet_id") == F.lit(pet)).select("owner_id").first()
        owner_id = None if row is None else row[0]
    return overview_rows(t).filter(F.col("owner_id") == F.lit(owner_id)).select("pet_name").limit(1)
