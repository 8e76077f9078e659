"""Integrity checks over any DataFrame.

Each check returns a DataFrame of findings and never raises. Counts are
computed in one aggregation pass per table (a partial aggregate on every
executor), and key checks count per key before any join, so a value held by
a third of all rows is one row when it reaches the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.expressions import fits_decimal


def _unpivot_counts(table: str, counts: DataFrame, names: list[str], value_name: str) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, column_name, value) rows."""
    if not names:
        raise ValueError("no columns to report")
    renamed = counts.select(*[F.col(f"`{n}`").cast("long").alias(f"c{i}") for i, n in enumerate(names)])
    stacked = renamed.unpivot([], [f"c{i}" for i in range(len(names))], "_slot", value_name)
    mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"c{i}"), F.lit(n))])
    return stacked.select(F.lit(table).alias("table_name"), mapping[F.col("_slot")].alias("column_name"),
                          F.col(value_name))


def null_counts(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows holding NULL per column (one row per column, 0 included)."""
    cols = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot_counts(table, counts, cols, "null_rows")


def range_failures(df: DataFrame, table: str, checks: Mapping[str, tuple[Column, int, int]]) -> DataFrame:
    """Rows failing an inclusive range per named check; NULL values pass.

    ``checks`` maps a reported column name to (expression, low, high).
    """
    names = list(checks)
    counts = df.agg(*[F.count_if(~expr.between(lo, hi)).alias(name) for name, (expr, lo, hi) in checks.items()])
    return _unpivot_counts(table, counts, names, "failing_rows")


def width_violations(df: DataFrame, table: str, widths: Mapping[str, int],
                     decimals: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Values longer than their width in characters, or not fitting decimal(p, s)
    after rounding; one row per listed column (dotted paths reach into structs)."""
    aggs, names = [], []
    for name, width in widths.items():
        aggs.append(F.count_if(F.char_length(F.col(name)) > width).alias(name))
        names.append(name)
    for name, (precision, scale) in (decimals or {}).items():
        aggs.append(F.count_if(~fits_decimal(F.col(name), precision, scale)).alias(name))
        names.append(name)
    return _unpivot_counts(table, df.agg(*aggs), names, "violating_rows")


def repeated_values(df: DataFrame, table: str, column: str, nulls_repeat: bool) -> DataFrame:
    """Values held by two or more rows. NULLs are reported (as one row) only when
    ``nulls_repeat`` is true, as for a primary key; a unique column allows many."""
    counted = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("occurrences"))
    keep = F.col("occurrences") >= 2
    if not nulls_repeat:
        keep = keep & F.col("_v").isNotNull()
    return counted.filter(keep).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("key_value"), "occurrences")


def orphan_keys(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with their row counts.

    The child is counted per value first; the anti join then meets one row
    per distinct value on each side.
    """
    counted = (child.filter(F.col(child_col).isNotNull())
               .groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return counted.join(parents, "_k", "left_anti").select(
        F.lit(child_table).alias("table_name"), F.lit(child_col).alias("column_name"),
        F.col("_k").cast("string").alias("key_value"), "rows")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value (NULL is its own value), most frequent first."""
    return (df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last()))


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true (a violation), else NULL.

    Each rule is (name, violation predicate); a NULL predicate is no violation.
    """
    expr = None
    for name, violated in rules:
        expr = F.when(violated, F.lit(name)) if expr is None else expr.when(violated, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
