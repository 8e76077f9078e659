"""Row-level table maintenance on DataFrames, and the guarded write.

Parquet tables are immutable, so an update, an insert or a type change is a
projection that produces the next version of the table. ``guarded_append``
is the write path of a stored table: it fills defaults, runs the table's
write-time rules, checks every integrity rule in one pass over the batch and
its parents, and either commits the new version or raises ``WriteRejected``
leaving the stored version untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.functions.expressions import fits_decimal
from pawledger.operators.checks import first_failed_rule
from pawledger.schema import TableRules
from pawledger.sources.store import TableStore


class WriteRejected(Exception):
    """A write broke integrity rules; ``violations`` maps each rule to its row count."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        super().__init__(f"write to {table} rejected: {violations}")


def update_rows(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None,
                touched: str | None = None) -> DataFrame:
    """``UPDATE df SET c = e, ... WHERE p`` as one projection.

    Every assignment and the predicate read the old row, so an assignment to
    the column the predicate tests does not change which rows match. A row
    whose predicate is NULL is left alone. With ``touched`` the result carries
    a boolean column saying which rows were updated, for write-time rules.
    """
    hit = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    values = {c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()}
    return df.withColumns({**values, touched: hit} if touched else values)


def with_defaults(batch: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape a batch to ``schema``: missing columns take their default (NULL when none);
    columns the batch supplies keep their values, an explicit NULL included."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def retype_offenders(df: DataFrame, column: str, dtype: T.DataType, using: Column | None = None) -> DataFrame:
    """Rows whose value cannot be converted to ``dtype``; a retype under ANSI raises on them."""
    source = F.col(column) if using is None else using
    return df.filter(source.isNotNull() & source.try_cast(dtype).isNull())


def retype_column(df: DataFrame, column: str, dtype: T.DataType, using: Column | None = None) -> DataFrame:
    """``ALTER COLUMN c TYPE t USING e``: convert every value; a bad value fails the action."""
    source = F.col(column) if using is None else using
    return df.withColumn(column, source.cast(dtype))


def id_series(spark: SparkSession, low: int, high: int, name: str = "id") -> DataFrame:
    """Consecutive integers ``low..high``, both included, generated on the executors."""
    return spark.range(low, high + 1).select(F.col("id").cast("int").alias(name))


def row_rules(rules: TableRules) -> list[tuple[str, Column]]:
    """Per-row violation predicates of a table: NOT NULL, widths, numeric widths and ranges."""
    out = [(f"not_null:{c}", F.col(c).isNull()) for c in rules.required]
    out += [(f"width:{c}", F.char_length(F.col(c)) > n) for c, n in rules.widths.items()]
    out += [(f"width:{c}", ~fits_decimal(F.col(c), p, s)) for c, (p, s) in rules.decimals.items()]
    out += [(f"range:{c}", ~F.col(c).between(lo, hi)) for c, (lo, hi) in rules.ranges.items()]
    return out


def write_violations(batch: DataFrame, existing: DataFrame | None, rules: TableRules,
                     parents: Sequence[tuple[str, DataFrame, str]] = ()) -> DataFrame:
    """(rule, rows) for everything a batch would break if appended to ``existing``.

    Row rules, key repeats within the batch, keys already stored and foreign
    keys (``parents`` lists child column, parent frame, parent column) are
    checked; NULL keys pass foreign keys, and a primary key is also NOT NULL.
    """
    flagged = batch.select(first_failed_rule(row_rules(rules)).alias("rule")).filter(F.col("rule").isNotNull())
    frames = [flagged.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))]
    for key in rules.key:
        repeats = (batch.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
                   .agg(F.lit(f"duplicate_key:{key}").alias("rule"), F.sum("count").alias("rows")))
        frames.append(repeats)
        if existing is not None:
            taken = (batch.join(existing.select(key).distinct(), key, "left_semi")
                     .agg(F.lit(f"key_exists:{key}").alias("rule"), F.count(F.lit(1)).alias("rows")))
            frames.append(taken)
    for column, parent, parent_column in parents:
        keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
        orphans = (batch.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
                   .agg(F.lit(f"foreign_key:{column}").alias("rule"), F.count(F.lit(1)).alias("rows")))
        frames.append(orphans)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("rows") > 0)


def guarded_append(store: TableStore, table: str, batch: DataFrame, rules: TableRules,
                   parents: Sequence[tuple[str, str, str]] = (),
                   before_write: Callable[[DataFrame], DataFrame] | None = None,
                   side_tables: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> int:
    """Append ``batch`` to a stored table only if it breaks no rule; otherwise raise.

    ``before_write`` applies the table's write-time rules (stamps, derived
    columns) to the batch first. ``parents`` lists (child column, parent table,
    parent column) in the same store. ``side_tables`` maps the accepted batch
    to other tables' rows to append in the same version (notices, say). The
    rule counts are a handful of rows and are the only data brought to the
    driver. On rejection nothing is written.
    """
    entries = store.entries()
    existing = store.read(table) if table in entries else None
    if before_write is not None:
        batch = before_write(batch)
    if existing is not None:
        batch = with_defaults(batch, existing.schema)
    parent_frames = [(c, store.read(p) if p != table else (existing if existing is not None else batch), pc)
                     for c, p, pc in parents]
    found = {r["rule"]: r["rows"] for r in write_violations(batch, existing, rules, parent_frames).collect()}
    if found:
        raise WriteRejected(table, found)
    appends = {table: batch, **(side_tables(batch) if side_tables else {})}
    return store.commit(appends=appends)
