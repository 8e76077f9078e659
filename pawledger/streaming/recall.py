"""Keeping the rabies recall table current as visits stream in.

Each arriving visit is kept if its subcode is a rabies subcode (a semi join
with the static price list), reduced to its (pet, date) pair, and dropped if
that pair was seen before (Spark's streaming deduplication keeps the seen
pairs in its state store, which lives in the checkpoint). New pairs of dogs
are appended to a Parquet sink, whose commit log makes each append happen
exactly once across restarts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawledger.functions.expressions import add_years
from pawledger.operators.joins import checked_broadcast
from pawledger.schema import RAW_SCHEMAS
from pawledger.session import new_work_dir
from pawledger.sources.tables import ClinicTables
from pawledger.streaming.common import default_state_partitions, file_stream, run_available, state_partitions

RECALL_COLUMNS = ["pet_id", "procedure_date", "kind", "next_visit"]
RECALL_SCHEMA = "pet_id long, procedure_date date, kind string, next_visit date"


def recall_updates(visits: DataFrame, patients: DataFrame, prices: DataFrame, kind: str = "Dog",
                   description: str = "Rabies") -> DataFrame:
    """New recall rows from a visit stream; static sides are the patients and price list."""
    subcodes = checked_broadcast(prices.filter(F.col("description") == description)
                                 .select("procedure_subcode").distinct())
    dogs = patients.filter(F.col("kind") == kind).select("pet_id", "kind").dropDuplicates(["pet_id"])
    pairs = (visits.join(subcodes, "procedure_subcode", "left_semi")
             .select("pet_id", "procedure_date")
             .dropDuplicates(["pet_id", "procedure_date"]))
    return (pairs.join(dogs, "pet_id")
            .select("pet_id", "procedure_date", "kind", add_years("procedure_date").alias("next_visit")))


def start_recall_stream(spark: SparkSession, source_dir: str, patients: DataFrame, prices: DataFrame,
                        table_path_out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, file_glob: str = "*.parquet",
                        partitions: int | None = None) -> StreamingQuery:
    """Start (or resume, with the same checkpoint) the recall stream into ``table_path_out``."""
    visits = file_stream(spark, source_dir, RAW_SCHEMAS["visit_log"], file_glob,
                         max_files_per_trigger)
    writer = (recall_updates(visits, patients, prices).writeStream
              .format("parquet").option("path", table_path_out).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


def recall_stream(spark: SparkSession, data_dir: str, as_of: date | None = None,
                  folder: str | None = None) -> DataFrame:
    """Run the recall stream over the visit log until it is caught up and return the recall table.

    A second call with the same ``folder`` reads only files that are new since the first.
    """
    t = ClinicTables(spark, data_dir)
    work = folder or new_work_dir(spark, "recall_stream")
    out = f"{work}/recall"
    query = start_recall_stream(spark, data_dir, t.patients, t.price_list, out, f"{work}/checkpoint",
                                file_glob="visit_log*.parquet", partitions=default_state_partitions(spark))
    run_available(query)
    # The schema is declared, as a log without rabies shots leaves no file to infer it from.
    return spark.read.schema(RECALL_SCHEMA).parquet(out)
