"""Order-dependent operators that avoid a single-partition window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves the whole input
into one task. These operators instead range-partition the input, compute a
running total inside each partition (Arrow batches, one pass), and add the
totals of all earlier partitions, which form a table with one row per
partition and so can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.operators.joins import is_small
from pawledger.session import checkpointed

# Inputs up to this many rows are ordered in a single task.
SINGLE_TASK_ROW_LIMIT = 100_000


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows of an order. With a full tie-break the result is unique;
    the planner runs it as a per-partition top-k, never a full sort."""
    return df.orderBy(*order).limit(k)


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def exclusive_running_total(df: DataFrame, order: Sequence[str], weight: str | None, out: str,
                            partitions: int | None = None, small: bool | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    ``order`` must identify rows uniquely (NULLs sort last). With ``weight``
    None every row weighs 1, so ``out`` is the 0-based position. The ranged
    rows are checkpointed so that both passes and any retried task see the
    same partitions. ``small`` says whether the input is known to be within
    ``SINGLE_TASK_ROW_LIMIT`` rows (for example because the table it comes
    from is); when None the input is counted, up to the limit.
    """
    order_cols = [F.col(c).asc_nulls_last() for c in order]
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    if small is None:
        small = is_small(df, SINGLE_TASK_ROW_LIMIT)
    if small:
        # A bounded input: one ordered window in one task is cheaper than ranging.
        running = F.sum("_w").over(Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1))
        return (df.withColumn("_w", w)
                .withColumn(out, F.coalesce(running, F.lit(0).cast("long")))
                .drop("_w"))
    n = _partition_count(df, partitions)
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id()))
    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])

    def local_prefix(batches):
        running = 0
        for pdf in batches:
            weights = pdf["_w"].astype("int64")
            csum = weights.cumsum()
            pdf["_local"] = (csum - weights + running).astype("int64")
            running += int(weights.sum())
            yield pdf

    local = checkpointed(ranged.mapInPandas(local_prefix, out_schema))
    totals = local.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0).cast("long")))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_part", "_offset", "_local", "_w"))


def percent_rank(df: DataFrame, value: str, out: str = "percent_rank") -> DataFrame:
    """``(rank - 1) / (n - 1)`` of ``value`` ascending, NULLs ranked last, 0 for one row.

    Rows are first counted per value, so a value held by many rows is one
    row of the ranking; ranks are then joined back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = exclusive_running_total(counts, [value], "_cnt", "_before")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    ranks = (ranked.crossJoin(F.broadcast(total))
             .select(F.col(value).alias("_value"),
                     F.when(F.col("_n") <= 1, F.lit(0.0))
                     .otherwise(F.col("_before").cast("double") / (F.col("_n") - 1).cast("double"))
                     .alias(out)))
    return df.join(ranks, df[value].eqNullSafe(F.col("_value")), "inner").drop("_value")


def assign_keys(df: DataFrame, order: Sequence[str], start_after: int | Column, out: str,
                small: bool | None = None) -> DataFrame:
    """Number rows ``start_after + 1, start_after + 2, ...`` in ``order``.

    ``order`` must be unique per row. Keys are dense and increasing; the
    caller keeps the high-water mark so removed keys are never handed out again.
    """
    positioned = exclusive_running_total(df, order, None, "_pos", small=small)
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after)).cast("long")
    return positioned.withColumn(out, base + F.col("_pos") + F.lit(1)).drop("_pos")


def dense_index(df: DataFrame, value: str, out: str = "idx") -> DataFrame:
    """Distinct non-NULL values of ``value`` numbered 0..n-1 in ascending order."""
    distinct = df.select(value).filter(F.col(value).isNotNull()).distinct()
    return exclusive_running_total(distinct, [value], None, out)


def ascending(cols: Sequence[str]) -> list[Column]:
    """Tie-break columns ascending with NULLs last, as the clinic database sorts."""
    return [F.col(c).asc_nulls_last() for c in cols]
