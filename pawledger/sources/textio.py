"""Text formats of whole tables: the clinic's CSV export and tab-separated dump blocks.

Lines are built with Column expressions and written with Spark's text
writer, so each executor formats and writes its own partitions. A header or
a block terminator is its own single-row partition placed first or last, so
it appears exactly once in the written file set and in the right place when
the part files are read in name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.sources.text import (dump_escape, dump_unescape, parse_record_literal, record_literal)

BLOCK_END = "\\."


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.StructType):
        return record_literal(c, dtype.fieldNames())
    return c.cast("string")


def _single_line(spark: SparkSession, text: str) -> DataFrame:
    return spark.createDataFrame([(text,)], "line string").coalesce(1)


# ---------------------------------------------------------------- CSV export

def csv_quote(text: Column) -> Column:
    """A CSV value with every value quoted: inner quotes doubled; NULL is written as nothing."""
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"')))


def csv_lines(df: DataFrame, header: list[str] | None = None) -> DataFrame:
    """The table as CSV lines: an unquoted header first, then one fully quoted line per row.

    Structs are written as record literals, which are then quoted as values.
    """
    names = header or df.columns
    body = df.select(F.concat_ws(",", *[csv_quote(_as_text(df, c)) for c in df.columns]).alias("line"))
    return _single_line(df.sparkSession, ",".join(names)).union(body)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row; part files keep the frame's partition order."""
    lines.write.mode("errorifexists").text(path)


# ---------------------------------------------------------------- dump blocks

def dump_lines(df: DataFrame) -> DataFrame:
    """A dump block: tab-separated escaped values per row, then the terminator line."""
    body = df.select(F.concat_ws("\t", *[dump_escape(_as_text(df, c)) for c in df.columns]).alias("line"))
    return body.union(_single_line(df.sparkSession, BLOCK_END))


def parse_dump_lines(lines: DataFrame, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Rows of a dump block under a declared schema.

    The terminator is dropped, each line is split on tabs, each field is
    unescaped, and structs are read back from their record literals. ``columns``
    names the fields in their order in the lines (by default that of the schema).
    A line with more or fewer fields fails the action.
    """
    columns = columns or schema.fieldNames()
    data = lines.filter(F.col("value") != BLOCK_END)
    values = F.split(F.col("value"), "\t", -1)
    fields = F.when(F.size(values) == len(columns), values).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(columns)} values: "), F.left("value", F.lit(200)))))
    data = data.select(fields.alias("_fields"))  # each line is split once for all columns
    cols = []
    for f in schema.fields:
        text = dump_unescape(F.element_at("_fields", columns.index(f.name) + 1))
        if isinstance(f.dataType, T.StructType):
            cols.append(parse_record_literal(text, f.dataType).alias(f.name))
        else:
            cols.append(text.cast(f.dataType).alias(f.name))
    return data.select(*cols)


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a dump block written by ``write_lines(dump_lines(df), path)``."""
    return parse_dump_lines(spark.read.text(path), schema)


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose count differs between ``a`` and ``b`` (NULLs compare equal).

    One aggregation over both inputs, instead of two set differences.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(-1).alias("_side")))
    return (tagged.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.sum("_side").alias("_diff"))
            .filter(F.col("_diff") != 0))


def plain_values(column: Column, dtype: T.DataType) -> list[Column]:
    """A value and its parts without structs; each is preceded by whether it is NULL, as hashes pass over NULLs."""
    if isinstance(dtype, T.StructType):
        return [column.isNull(), *[v for f in dtype.fields for v in plain_values(column.getField(f.name), f.dataType)]]
    return [column.isNull(), F.to_json(column) if isinstance(dtype, T.ArrayType) else column]


def multiset_comparison(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a``, rows of ``b``, and whether both hold the same rows the same number of times.

    Each table is read once and no row is shuffled: what is compared are the row
    counts and the sums of two 64-bit hashes of every row, which do not depend
    on the order of rows. Tables that differ pass as equal with a chance of
    about 1 in 2^128.
    """
    def summary(df: DataFrame, side: str) -> DataFrame:
        values = [v for f in df.schema.fields for v in plain_values(F.col(f"`{f.name}`"), f.dataType)]
        hashes = df.select(*[F.xxhash64(F.lit(salt), *values).alias(f"_{salt}") for salt in (1, 2)])
        # Pieces of 24 bits: their sums stay within 64 bits for 500 billion rows.
        sums = [F.sum(F.shiftrightunsigned(c, shift).bitwiseAND(F.lit(0xFFFFFF)))
                for c in hashes.columns for shift in (0, 24, 48)]
        return hashes.agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.array(*sums).alias(f"_{side}_sums"))

    same = (F.col("left_rows") == F.col("right_rows")) & (F.col("_left_sums") == F.col("_right_sums"))
    return summary(a, "left").crossJoin(summary(b, "right")).select("left_rows", "right_rows", same.alias("same_rows"))


def same_schema(a: DataFrame, b: DataFrame) -> bool:
    """Same column names and types, in order (nullability is not compared)."""
    return a.schema.simpleString() == b.schema.simpleString()


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows the same number of times, with the same schema."""
    if not same_schema(a, b):
        return False
    return multiset_difference(a, b).limit(1).count() == 0
