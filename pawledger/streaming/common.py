"""Shared pieces of the streaming jobs: sources, epoch folders and run helpers.

Durable state lives in two places: Spark's streaming checkpoint (source
offsets and state stores) and epoch-numbered Parquet folders that a
``foreachBatch`` writer overwrites for its own epoch only. A replayed epoch
therefore rewrites exactly what it wrote before, so a restart after any
failure neither loses nor duplicates rows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``,
    under a declared schema; files are taken oldest first. A folder of that name,
    as Spark writes a table, counts with all files in it."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint; the setting is changed only while the query starts. None keeps
    the session's value; the streaming jobs default to the cluster's parallelism.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def default_state_partitions(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def write_epoch(df: DataFrame, root: str, epoch: int, partition_by: str | None = None) -> None:
    """Write (or rewrite) the output of one epoch; other epochs are untouched."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(epoch_path(root, epoch))


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                up_to: int | None = None) -> DataFrame:
    """Rows of all written epochs (optionally only epochs < ``before`` or <= ``up_to``),
    with an ``epoch`` column; empty when nothing was written yet."""
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(f"{root}/epoch=*")
    except AnalysisException:
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col("epoch") < before)
    if up_to is not None:
        df = df.filter(F.col("epoch") <= up_to)
    return df


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
