"""Scalar Column expressions with the clinic database's semantics.

Every helper returns a native Spark ``Column``, so it runs inside whole-stage
code generation; none of them calls Python per row. Where Spark's obvious
spelling differs from the clinic's SQL (integer division, rounding casts,
``CONCAT`` and NULL), the helper states the rule it follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division that truncates toward zero (``7 div 2 = 3``); a zero divisor raises."""
    return F.call_function("div", col(a), col(b))


def round_half_away(value: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (20.5 -> 21, -20.5 -> -21), exact on decimals."""
    return F.round(col(value), scale)


def round_to_int(value: str | Column) -> Column:
    """Round half away from zero and return an ``int``, as ``::int`` does on a decimal."""
    return F.round(col(value), 0).cast(T.IntegerType())


def to_decimal(value: str | Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` digits, then narrow to decimal(p, s).

    A value that does not fit raises under ANSI mode, as a numeric column does.
    """
    return F.round(col(value), scale).cast(T.DecimalType(precision, scale))


def fits_decimal(value: str | Column, precision: int, scale: int) -> Column:
    """True when the rounded value fits decimal(p, s); NULL stays NULL."""
    v = col(value)
    rounded = F.round(v, scale).cast(T.DecimalType(38, scale))
    bound = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, scale))
    return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(F.abs(rounded) < bound)


def concat_skip_nulls(*parts: str | Column) -> Column:
    """``CONCAT``: join values as text, skipping NULLs; never NULL itself."""
    return F.concat_ws("", *[col(p).cast("string") for p in parts])


def concat_strict(*parts: str | Column) -> Column:
    """``a || b``: join values as text; any NULL makes the result NULL."""
    return F.concat(*[col(p).cast("string") for p in parts])


def add_years(date: str | Column, years: int = 1) -> Column:
    """Date plus whole calendar years; 29 February becomes 28 February."""
    return F.add_months(col(date), 12 * years)


def quarter(date: str | Column) -> Column:
    """Calendar quarter 1..4 of a date, NULL for NULL."""
    return F.quarter(col(date))


def uniform_unit(seed: int, *keys: str | Column) -> Column:
    """A repeatable uniform value in [0, 1) from a seed and a row's key columns.

    It hashes the seed with the key, so it does not depend on partitioning,
    task order or retries, unlike ``rand(seed)``.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in keys])
    low32 = F.pmod(h, F.lit(2 ** 32))
    return low32.cast("double") / F.lit(float(2 ** 32))


def uniform_int(seed: int, low: int, high: int, *keys: str | Column) -> Column:
    """A repeatable uniform integer in [low, high] from a seed and a row's key."""
    return (F.lit(low) + F.floor(uniform_unit(seed, *keys) * F.lit(high - low + 1))).cast("long")


def uniform_date(lo: str, hi: str, seed: int, *keys: str | Column) -> Column:
    """``lo + floor((hi - lo + 1) * u)`` days, both bounds included."""
    lo_d = F.to_date(F.lit(lo))
    span = F.datediff(F.to_date(F.lit(hi)), lo_d) + F.lit(1)
    offset = F.floor(span * uniform_unit(seed, *keys)).cast("int")
    return F.date_add(lo_d, offset)

