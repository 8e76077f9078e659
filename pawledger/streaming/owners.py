"""Applying the contact change feed to the owners table as a stream.

The stream aggregates changes per owner code with the same order-aware
summary as the batch merge (``pawledger.plans.maintenance.change_summary``):
for every contact field, the value of the latest update by (changed_at,
change_id). Spark keeps that summary in its state store and emits, each
trigger, the owners whose summary changed; a late message with an older
timestamp cannot win, and a repeated message changes nothing. Each epoch's
emitted rows are written to their own folder, so the owners table is the
loaded owners merged with the latest summary row per code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawledger.plans.loads import owners_load
from pawledger.plans.maintenance import change_summary, merge_change_summary
from pawledger.schema import RAW_SCHEMAS
from pawledger.session import new_work_dir
from pawledger.sources.tables import ClinicTables
from pawledger.streaming.common import (default_state_partitions, file_stream, read_epochs, run_available,
                                        state_partitions, write_epoch)


class OwnerChangesStream:
    """The change-feed stream with its durable summary folder under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def summary_root(self) -> str:
        return f"{self.root}/summary"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _summary_schema(self):
        empty = self.spark.createDataFrame([], RAW_SCHEMAS["contact_updates"])
        return change_summary(empty).schema

    def start(self, source_dir: str, available_now: bool = True,
              max_files_per_trigger: int | None = None, file_glob: str = "*.parquet",
              partitions: int | None = None) -> StreamingQuery:
        changes = file_stream(self.spark, source_dir, RAW_SCHEMAS["contact_updates"], file_glob,
                         max_files_per_trigger)
        root = self.summary_root

        def write(batch: DataFrame, epoch: int) -> None:
            write_epoch(batch, root, epoch)

        writer = (change_summary(changes).writeStream.outputMode("update")
                  .option("checkpointLocation", self.checkpoint).foreachBatch(write))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        with state_partitions(self.spark, partitions):
            return writer.start()

    def summary(self) -> DataFrame:
        """The latest summary row per owner code over all written epochs."""
        schema = self._summary_schema()
        rows = read_epochs(self.spark, self.summary_root, schema)
        fields = [c for c in schema.fieldNames() if c != "owner_id"]
        latest = rows.groupBy("owner_id").agg(F.max_by(F.struct(*fields), "epoch").alias("_latest"))
        return latest.select("owner_id", *[F.col(f"_latest.{c}").alias(c) for c in fields])

    def owners(self, base_owners: DataFrame, as_of: date | None = None) -> DataFrame:
        """The owners table: the loaded owners with the streamed changes applied."""
        return merge_change_summary(base_owners, self.summary(), as_of)


def owner_changes_stream(spark: SparkSession, data_dir: str, as_of: date | None = None,
                         folder: str | None = None) -> DataFrame:
    """Stream the whole change feed onto the loaded owners and return the resulting table.

    A second call with the same ``folder`` reads only files that are new since the first.
    """
    t = ClinicTables(spark, data_dir)
    job = OwnerChangesStream(spark, folder or new_work_dir(spark, "owner_changes_stream"))
    run_available(job.start(data_dir, file_glob="contact_updates*.parquet",
                            partitions=default_state_partitions(spark)))
    return job.owners(owners_load(t.clinic_owners).accepted, as_of)
