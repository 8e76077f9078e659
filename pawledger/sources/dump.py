"""A whole database as one dump text: a block of rows per table, each behind a line that names its columns.

``COPY table (column, ...) FROM stdin;`` starts a block, a line ``\\.`` ends it,
and what stands between blocks is skipped. Inside a block every line is a row,
whatever it looks like: values escape their backslashes, so no row is ``\\.``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.operators.checks import union_all
from pawledger.sources.textio import BLOCK_END, dump_lines, parse_dump_lines, write_lines

START_LINE = re.compile(r"COPY (?:\w+\.)?(\w+) \((.+)\) FROM stdin;")

# Where a line stands: part file, place of the read split in it, and row of the split.
PLACE = ["part", "split", "row"]


def write_database(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write all tables as one dump text; the part files in name order make up the text."""
    blocks = []
    for name, df in tables.items():
        columns = sorted(df.columns)
        head = ["--", f"-- Data of {name}", "--", "", f"COPY {name} ({', '.join(columns)}) FROM stdin;"]
        blocks += [df.sparkSession.createDataFrame([(line,) for line in head], "line string").coalesce(1),
                   dump_lines(df.select(*columns))]
    write_lines(union_all(blocks), path)


def fixed_place(place: tuple[int, ...]) -> Column:
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(PLACE, place, strict=True)])


def number_lines(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """The lines of a text with their places, kept in ``work_dir`` so that every reader sees the same places."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    (spark.read.text(path)
     .select("value", F.coalesce(part.try_cast("long"), F.lit(0)).alias("part"),
             F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
     .write.parquet(work_dir))
    return spark.read.parquet(work_dir)


def read_database(spark: SparkSession, path: str, schemas: Mapping[str, T.StructType],
                  work_dir: str) -> dict[str, DataFrame]:
    """The tables of a dump text under their declared schemas; several blocks of one table are joined.

    A split of a large file does not say to which table its lines belong. The end
    lines, one per table, cut the text into sections, and the first start line of
    a section names the table of all lines behind it. Only these lines reach the
    driver. A row with too few or too many values fails the reading.
    """
    lines = number_lines(spark, path, work_dir)
    place = F.struct(*PLACE)
    ends = [tuple(r) for r in lines.filter(F.col("value") == BLOCK_END).select(*PLACE).orderBy(*PLACE).collect()]
    passed = F.lit(0)
    for end in ends:
        passed = passed + (place > fixed_place(end)).cast("int")
    starts = (lines.filter(F.col("value").rlike(f"^{START_LINE.pattern}$")).groupBy(passed.alias("section"))
              .agg(F.min(F.struct(*PLACE, "value")).alias("first")).collect())

    found: dict[str, list[DataFrame]] = {}
    for section, first in starts:
        name, columns = START_LINE.fullmatch(first["value"]).groups()
        if section == len(ends):
            raise ValueError(f"the dump ends inside the rows of {name}")
        begin, end = tuple(first)[:3], ends[section]
        # The part numbers alone let the reader skip the other tables' row groups.
        rows = lines.filter(F.col("part").between(begin[0], end[0]) & (place > fixed_place(begin))
                            & (place < fixed_place(end)))
        found.setdefault(name, []).append(parse_dump_lines(rows, schemas[name], columns.split(", ")))
    return {name: union_all(frames) for name, frames in found.items()}
