"""Data-derived defaults for report parameters that name one city, pet or owner.

Reports such as a city's visit costs need a concrete value. When the caller
gives none, these helpers pick a representative one from the data with a
small aggregation and return it as a scalar, so the report's own filter can
still be pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_common(df: DataFrame, column: str):
    """The most frequent non-NULL value of ``column`` (ties: smallest value)."""
    row = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).select(column).first())
    return None if row is None else row[0]


def busiest_pet(visits: DataFrame, patients: DataFrame | None = None, min_age: int | None = None):
    """The pet with the most visit rows (ties: smallest id), optionally among
    patients of at least ``min_age`` years."""
    v = visits.filter(F.col("pet_id").isNotNull())
    if patients is not None:
        eligible = patients
        if min_age is not None:
            eligible = eligible.filter(F.col("age") >= min_age)
        v = v.join(eligible.select("pet_id").distinct(), "pet_id", "left_semi")
    return (v.groupBy("pet_id").count()
            .orderBy(F.col("count").desc(), F.col("pet_id").asc()).select("pet_id").first() or [None])[0]


# SQL spellings of the same defaults, for the expected-result statements.
MOST_COMMON_CITY_SQL = (
    "(SELECT city FROM clinic_owners WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)")
BUSIEST_PET_SQL = (
    "(SELECT pet_id FROM visit_log WHERE pet_id IS NOT NULL GROUP BY pet_id "
    "ORDER BY count(*) DESC, pet_id LIMIT 1)")
BUSIEST_ADULT_PET_SQL = (
    "(SELECT pet_id FROM visit_log WHERE pet_id IN (SELECT pet_id FROM patients WHERE age >= 2) "
    "GROUP BY pet_id ORDER BY count(*) DESC, pet_id LIMIT 1)")


def render_sql(sql: str) -> str:
    """Fill the parameter placeholders of an expected-result statement with the default subqueries."""
    return (sql.replace("{MOST_COMMON_CITY}", MOST_COMMON_CITY_SQL)
            .replace("{BUSIEST_PET}", BUSIEST_PET_SQL)
            .replace("{BUSIEST_ADULT_PET}", BUSIEST_ADULT_PET_SQL))
