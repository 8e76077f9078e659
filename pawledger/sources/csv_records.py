"""Records of CSV texts with line breaks inside quoted values, read by many tasks however large a file is.

A split of a file does not tell whether it begins inside a quoted value. Only
lines with an odd number of quotes open or close such a value across a line
end, so their count before a line decides: even, and the line begins a record.
Each task counts within its splits, and one small row per split carries the
counts across. Lines that are whole records stay where they are; only the parts
of longer records are brought together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.operators.joins import checked_broadcast

LINE_SCHEMA = "file string, split long, row long, turns_before long, turns int, value string"


def count_turns(batches):
    """Number a task's lines; ``turns`` is 1 for a line with an odd number of quotes."""
    rows = turned = 0
    for batch in batches:
        turns = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False) % 2
        before = turned + np.cumsum(turns, dtype=np.int64) - turns
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("split"), pa.array(np.arange(rows, rows + len(turns)), pa.int64()),
             pa.array(before, pa.int64()), pa.array(turns, pa.int32()), batch.column("value")],
            ["file", "split", "row", "turns_before", "turns", "value"])
        rows, turned = rows + len(turns), turned + int(turns.sum())


def read_records(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """``record`` texts of the files at ``path``, and whether each ``leads`` its file.

    The numbered lines are kept in the new folder ``work_dir``, so that all
    steps see the same splits. Blank lines between records are left out. A file
    that ends inside a quoted value fails the reading.
    """
    (spark.read.option("lineSep", "\n").text(path)
     .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
     .mapInArrow(count_turns, LINE_SCHEMA).write.parquet(work_dir))
    lines = spark.read.parquet(work_dir)

    in_file = Window.partitionBy("file")
    earlier = in_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "split")
              .agg(F.sum("turns").alias("turns"), F.min("turns_before").alias("first_turns"), F.min("row").alias("first_row"))
              .select("file", "split", "first_row",
                      (F.coalesce(F.sum("turns").over(earlier), F.lit(0)) - F.col("first_turns")).alias("shift"),
                      (F.min("split").over(in_file) == F.col("split")).alias("leading_split"),
                      (F.sum("turns").over(in_file) % 2 == 1).alias("unclosed")))
    before = F.when(F.col("unclosed"), F.raise_error(F.concat(F.lit("a quoted value is not closed in "), F.col("file")))
                    .cast("long")).otherwise(F.col("turns_before") + F.col("shift"))
    placed = (lines.join(checked_broadcast(splits, materialize=True), ["file", "split"])
              .select("file", "split", "row", "turns", "value", before.alias("before"),
                      (F.col("leading_split") & (F.col("row") == F.col("first_row"))).alias("leads")))

    whole = (F.col("before") % 2 == 0) & (F.col("turns") == 0)
    blank = F.trim(F.col("value"), F.lit(" \r")) == ""
    single = placed.filter(whole & ~blank).select(F.col("value").alias("record"), "leads")
    # All lines of one long record share the number of turns up to its opening one.
    opening = F.when(F.col("before") % 2 == 1, F.col("before")).otherwise(F.col("before") + 1)
    parts = F.array_sort(F.collect_list(F.struct("split", "row", "value")))
    joined = (placed.filter(~whole).groupBy("file", opening.alias("opening"))
              .agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"),
                   F.max("leads").alias("leads")))
    return single.unionByName(joined.select("record", "leads"))
