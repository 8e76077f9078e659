"""Delimited text files with declared schemas.

Columns are matched by position and the header line is skipped, not read
for names. A malformed line fails the load (``FAILFAST``), and every column
is materialised before the result is returned, because Spark only parses
the columns a query reads and would otherwise accept bad values in pruned
columns. An unquoted empty field is NULL, and a quoted empty field an empty
string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.session import new_work_dir
from pawledger.sources.csv_records import read_records

# What the parser hands on for an unquoted empty field: a character that no text may contain.
NULL_MARK = "\ufdd0"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write CSV files to the new folder ``path``, each with a header line; inner quotes are doubled."""
    (df.write.mode("errorifexists")
     .option("header", "true").option("sep", delimiter)
     .option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(path))


def parser_options(delimiter: str) -> dict[str, str]:
    return {"sep": delimiter, "quote": '"', "escape": '"', "nullValue": NULL_MARK, "mode": "FAILFAST"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",",
                   header: bool = True) -> DataFrame:
    """The rows of CSV files at ``path`` under ``schema``, one per line; lazily evaluated."""
    return (spark.read.schema(schema).options(**parser_options(delimiter))
            .option("header", str(header).lower())
            .option("enforceSchema", "true")
            .csv(path))


def read_multiline(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",",
                   header: bool = True) -> DataFrame:
    """The rows of CSV files whose quoted values may hold line breaks; large files are read by many tasks."""
    records = read_records(spark, path, new_work_dir(spark, "csv-lines"))
    if header:
        records = records.filter(~F.col("leads"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv("record", fields, {**parser_options(delimiter), "multiLine": "true"})
    return records.select(parsed.alias("row")).select("row.*")


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, target: str, delimiter: str = ",",
                   header: bool = True, multiline: bool = False) -> DataFrame:
    """Parse every column of the files and store them as Parquet at ``target``.

    Writing all columns forces each value to be parsed, so a bad value fails
    the load here, on the executors, rather than in a later query. ``multiline``
    allows line breaks inside quoted values.
    """
    read = read_multiline if multiline else read_delimited
    read(spark, path, schema, delimiter, header).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)
