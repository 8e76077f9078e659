"""Changes to the rebuilt clinic: guarded updates in a row, and closing a branch.

Each job rebuilds the clinic's tables in the store in ``folder`` (or in a fresh
one) and then changes them there, one version per change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.references import cascade_delete
from pawledger.plans import loads
from pawledger.plans.guarded import rebuild_clinic
from pawledger.plans.stored import open_store
from pawledger.plans.writes import update_rows_of
from pawledger.sources.store import TableStore


def rebuilt_store(spark: SparkSession, data_dir: str, folder: str | None) -> TableStore:
    """A store that holds the clinic's tables as loaded."""
    store = open_store(spark, folder)
    rebuild_clinic(spark, data_dir, store.root)
    return store


def default_updates() -> list[tuple[str, dict[str, Column], Column | None]]:
    """(table, assignments, condition): updates of every kind, some of which break a rule."""
    return [
        ("owners", {"street_address": F.concat("street_address", F.lit(", "), "city")}, None),
        ("pets", {"age": F.col("age") + 1}, None),
        ("pets", {"age": F.col("age") + 1}, F.col("age") < 19),
        ("vets", {"vet_id": F.lit(2).cast("long")}, None),
        ("vets", {"vet_id": F.col("vet_id") + 1_000_000_000}, None),
        ("history", {"vet_id": F.lit(1).cast("long")}, F.col("procedure_type") == "EMERGENCY"),
        ("owners", {"owner_id": F.concat(F.lit("C"), "owner_id")}, F.char_length("owner_id") < 8),
    ]


def guarded_updates(spark: SparkSession, data_dir: str, as_of: date | None = None, folder: str | None = None,
                    updates: Sequence[tuple[str, dict[str, Column], Column | None]] | None = None) -> DataFrame:
    """Run updates one after another, each whole or not at all, and report what each of them did.

    A refused update leaves every table as it was. Changed keys reach the rows
    that refer to them.
    """
    store = rebuilt_store(spark, data_dir, folder)
    report = []
    for number, (table, assignments, where) in enumerate(updates or default_updates(), 1):
        done = update_rows_of(store, table, assignments, where, as_of)
        report.append((number, table, done.matched_rows, done.broken_rule, done.changed_rows, done.carried_rows))
    return spark.createDataFrame(report, "update_no int, table_name string, matched_rows long, broken_rule string, "
                                         "changed_rows long, carried_rows long")


# The updates' effects follow from the loaded tables, as only three of them are stored: ages, vet and owner keys.
GUARDED_UPDATES_SQL = f"""
WITH o AS ({loads.LOAD_OWNERS_SQL}), s AS ({loads.LOAD_VET_STAFF_SQL}),
p AS (SELECT * FROM ({loads.LOAD_PATIENTS_SQL}) WHERE owner_id IS NULL OR owner_id IN (SELECT owner_id FROM o)),
h AS (SELECT * FROM visit_log WHERE coalesce(vet_id, 1) IN (SELECT vet_id FROM s)
      AND (pet_id IS NULL OR pet_id IN (SELECT pet_id FROM p))),
short AS (SELECT owner_id FROM o WHERE length(owner_id) < 8),
u AS (
  SELECT 1 AS update_no, 'owners' AS table_name, (SELECT count(*) FROM o) AS matched_rows,
         (SELECT CASE WHEN max(length(street_address || ', ' || city)) > 32 THEN 'width' END FROM o) AS broken_rule,
         0 AS carried
  UNION ALL SELECT 2, 'pets', (SELECT count(*) FROM p), (SELECT CASE WHEN max(age) = 19 THEN 'range' END FROM p), 0
  UNION ALL SELECT 3, 'pets', (SELECT count(*) FROM p WHERE age < 19), NULL, 0
  UNION ALL SELECT 4, 'vets', (SELECT count(*) FROM s), (SELECT CASE WHEN count(*) > 1 THEN 'key' END FROM s), 0
  UNION ALL SELECT 5, 'vets', (SELECT count(*) FROM s), NULL, (SELECT count(*) FROM h)
  UNION ALL SELECT 6, 'history', (SELECT count(*) FROM h WHERE procedure_type = 'EMERGENCY'),
                   (SELECT CASE WHEN count(*) > 0 THEN 'reference' END FROM h WHERE procedure_type = 'EMERGENCY'), 0
  UNION ALL SELECT 7, 'owners', (SELECT count(*) FROM short), NULL,
                   (SELECT count(*) FROM p WHERE owner_id IN (SELECT owner_id FROM short)))
SELECT update_no, table_name, matched_rows, broken_rule,
       CASE WHEN broken_rule IS NULL THEN matched_rows ELSE 0 END AS changed_rows, carried::BIGINT AS carried_rows
FROM u
"""


def close_branch(spark: SparkSession, data_dir: str, city: str | None = None, folder: str | None = None) -> DataFrame:
    """Delete a city's owners and vets, the owners' pets, and the visits of these pets and vets.

    Without ``city`` the one with the most owners closes. Returns the rows
    deleted from and left in each table.
    """
    store = rebuilt_store(spark, data_dir, folder)
    if city is None:
        largest = (store.read("owners").groupBy("city").agg(F.count(F.lit(1)).alias("owners"))
                   .orderBy(F.desc("owners"), "city").first())
        city = largest["city"] if largest else ""
    return cascade_delete(store, {"owners": F.col("city") == city, "vets": F.col("address.city") == city},
                          ["owners", "vets", "pets", "history"])


CLOSE_BRANCH_SQL = f"""
WITH o AS ({loads.LOAD_OWNERS_SQL}), s AS ({loads.LOAD_VET_STAFF_SQL}),
p AS (SELECT * FROM ({loads.LOAD_PATIENTS_SQL}) WHERE owner_id IS NULL OR owner_id IN (SELECT owner_id FROM o)),
h AS (SELECT * REPLACE (coalesce(vet_id, 1) AS vet_id) FROM visit_log WHERE coalesce(vet_id, 1) IN (SELECT vet_id FROM s)
      AND (pet_id IS NULL OR pet_id IN (SELECT pet_id FROM p))),
c AS (SELECT city FROM o GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
go AS (SELECT owner_id FROM o WHERE city = (FROM c)), gv AS (SELECT vet_id FROM s WHERE address.city = (FROM c)),
gp AS (SELECT pet_id FROM p WHERE owner_id IN (FROM go)),
n AS (SELECT 'owners' AS table_name, owner_id IN (FROM go) AS gone FROM o
      UNION ALL SELECT 'vets', vet_id IN (FROM gv) FROM s
      UNION ALL SELECT 'pets', coalesce(owner_id IN (FROM go), false) FROM p
      UNION ALL SELECT 'history', coalesce(pet_id IN (FROM gp), false) OR vet_id IN (FROM gv) FROM h)
SELECT table_name, (count(*) FILTER (gone))::BIGINT AS deleted_rows, (count(*) FILTER (NOT gone))::BIGINT AS remaining_rows
FROM n GROUP BY table_name
UNION ALL SELECT t, 0, 0 FROM (VALUES ('owners'), ('vets'), ('pets'), ('history')) v(t) WHERE t NOT IN (SELECT table_name FROM n)
"""
