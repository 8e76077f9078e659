"""The clinic's own functions as Column expressions.

These restate the clinic database's SQL and procedural functions so that they
inline into query plans; each can also be registered as a SQL function with
``register_sql_functions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.expressions import col, concat_strict, round_to_int

# Price thresholds of the clinic's banding: below 25 is inexpensive, 25 to 100
# is mid-range, above 100 is premium.
MID_RANGE_FROM = 25
PREMIUM_ABOVE = 100


def full_name(name: str | Column = "name", surname: str | Column = "surname") -> Column:
    """Name, one space, surname; NULL if either is NULL."""
    return concat_strict(col(name), F.lit(" "), col(surname))


def contact_details(street="street_address", city="city", state="state", phone="phone",
                    email="email") -> Column:
    """Street, city, state, phone and email joined by ', '; NULL if any part is NULL."""
    sep = F.lit(", ")
    return concat_strict(col(street), sep, col(city), sep, col(state), sep,
                         col(phone).cast("string"), sep, col(email))


def price_band(price: str | Column = "price") -> Column:
    """Inline banding: NULL price gives NULL."""
    p = col(price)
    return (F.when(p < MID_RANGE_FROM, F.lit("inexpensive"))
            .when((p >= MID_RANGE_FROM) & (p <= PREMIUM_ABOVE), F.lit("mid-range"))
            .when(p > PREMIUM_ABOVE, F.lit("premium")))


def price_category(price: str | Column = "price") -> Column:
    """The category function: a NULL price falls through to 'inexpensive'."""
    p = col(price)
    return (F.when(p > PREMIUM_ABOVE, F.lit("premium"))
            .when(p >= MID_RANGE_FROM, F.lit("mid-range"))
            .otherwise(F.lit("inexpensive")))


def price_incl_vat(price: str | Column, percent: int | Column) -> Column:
    """``price * percent / 100`` as an exact decimal (123 adds 23%)."""
    pct = percent if isinstance(percent, Column) else F.lit(percent)
    return col(price).cast("decimal(12,0)") * pct.cast("decimal(12,0)") / F.lit(100).cast("decimal(3,0)")


def gross_price(price: str | Column, percent: int) -> Column:
    """Tax-inclusive price rounded half away from zero to an integer."""
    return round_to_int(price_incl_vat(price, percent))


def to_int(text: str | Column) -> Column:
    """Text to integer: surrounding spaces allowed, NULL stays NULL, bad text raises."""
    return F.trim(col(text)).cast("int")


def total_pay(salary="salary_fixed", rate="overhours_rate", hours="overhours") -> Column:
    """Fixed salary plus rate times overhours, exact; NULL when a part is NULL."""
    return col(salary) + col(rate) * col(hours)


def highest_salary(vets: DataFrame) -> DataFrame:
    """Highest fixed salary over all staff as one row (NULL when there is none)."""
    return vets.agg(F.max("salary_fixed").alias("max_salary"))


# SQL definitions of the scalar functions, for SQL users of the same session.
SQL_FUNCTIONS = {
    "price_category": (
        "CREATE OR REPLACE TEMPORARY FUNCTION price_category(price INT) RETURNS STRING RETURN "
        "CASE WHEN price > 100 THEN 'premium' WHEN price >= 25 THEN 'mid-range' ELSE 'inexpensive' END"),
    "price_incl_vat": (
        "CREATE OR REPLACE TEMPORARY FUNCTION price_incl_vat(price INT, percent DECIMAL(12,0)) "
        "RETURNS DECIMAL(38,6) RETURN CAST(price AS DECIMAL(12,0)) * percent / 100"),
    "full_name": (
        "CREATE OR REPLACE TEMPORARY FUNCTION full_name(name STRING, surname STRING) RETURNS STRING "
        "RETURN name || ' ' || surname"),
    "contact_details": (
        "CREATE OR REPLACE TEMPORARY FUNCTION contact_details(street STRING, city STRING, state STRING, "
        "phone BIGINT, email STRING) RETURNS STRING RETURN "
        "street || ', ' || city || ', ' || state || ', ' || CAST(phone AS STRING) || ', ' || email"),
    "toint": "CREATE OR REPLACE TEMPORARY FUNCTION toint(t STRING) RETURNS INT RETURN CAST(trim(t) AS INT)",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Make the clinic's functions callable from ``spark.sql``; no Python runs per row."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
