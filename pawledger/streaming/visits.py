"""Ingesting the visit log as a stream with the batch guard of the batch load.

A load batch may arrive over several triggers, so its rows join the history
only when it is complete: once a row of another batch with a later
``loaded_at`` has arrived, or when the stream has ended. Each trigger
(``foreachBatch``, epoch N) writes, each to its own ``epoch=N`` folder:

* ``staging`` - the epoch's rows in history shape;
* ``status``  - per batch id, the latest ``loaded_at`` and the first broken
  rule among the epoch's rows (parents are checked against the static tables).

The history is the staged rows of all complete batches without a broken rule.
So a late valid row of an accepted batch joins the history by itself, and a
late row that breaks a rule withdraws its whole batch. A trigger reads and
writes only its own rows, and a replayed epoch rewrites what it wrote before:
nothing is lost or appended twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pawledger.plans.loads import HISTORY_COLUMNS, RULE_COLUMN, VISIT_RULES, batch_violations, history_rows
from pawledger.schema import HISTORY_SCHEMA, RAW_SCHEMAS
from pawledger.session import new_work_dir
from pawledger.sources.tables import ClinicTables
from pawledger.streaming.common import file_stream, read_epochs, run_available, write_epoch

STATUS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
    T.StructField(RULE_COLUMN, T.StringType()),
])
ENDED_SCHEMA = T.StructType([T.StructField("last_epoch", T.LongType())])


class VisitIngest:
    """The guarded visit stream with its durable folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, patients: DataFrame, vets: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.patients = patients
        self.vets = vets

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self._folder("checkpoint")

    def process(self, visits: DataFrame, epoch: int) -> None:
        """Handle one trigger: stage its rows and note what they say about their batches."""
        rows = history_rows(visits)
        write_epoch(rows, self._folder("staging"), epoch)
        last = visits.groupBy("batch_id").agg(F.max("loaded_at").alias("last_loaded_at"))
        broken = batch_violations(rows, self.patients, self.vets)
        write_epoch(last.join(broken, "batch_id", "left"), self._folder("status"), epoch)

    def start(self, source_dir: str, available_now: bool = True,
              max_files_per_trigger: int | None = None, file_glob: str = "*.parquet") -> StreamingQuery:
        visits = file_stream(self.spark, source_dir, RAW_SCHEMAS["visit_log"], file_glob,
                         max_files_per_trigger)
        writer = visits.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def finish(self) -> None:
        """At the end of the stream, count every batch that has arrived as complete.

        The mark lies in a folder that no trigger writes, and repeating it changes nothing.
        """
        last = read_epochs(self.spark, self._folder("status"), STATUS_SCHEMA).agg(F.max("epoch")).first()[0]
        if last is not None:
            write_epoch(self.spark.createDataFrame([(last,)], ENDED_SCHEMA), self._folder("ended"), last)

    # -- results -----------------------------------------------------------------

    def _complete_batches(self) -> DataFrame:
        """batch_id and the first broken rule (NULL if none) of every complete batch."""
        rank = F.array_position(F.array(*[F.lit(r) for r in VISIT_RULES]), F.col(RULE_COLUMN))
        batches = (read_epochs(self.spark, self._folder("status"), STATUS_SCHEMA).groupBy("batch_id")
                   .agg(F.min_by("last_loaded_at", "epoch").alias("seen_at"), F.max("last_loaded_at").alias("last_loaded_at"),
                        F.min("epoch").alias("first_epoch"),
                        F.min(F.when(F.col(RULE_COLUMN).isNotNull(), F.struct(rank.alias("r"), RULE_COLUMN))).alias("first")))
        ended = read_epochs(self.spark, self._folder("ended"), ENDED_SCHEMA).agg(F.max("last_epoch")).first()[0]
        # A batch is compared with the latest row of the other batches, as its own later rows do not complete it.
        # What it is compared by is the state in which it was first seen, so a complete batch stays complete.
        latest = batches.orderBy(F.col("last_loaded_at").desc_nulls_last(), "batch_id").limit(2).collect()
        newest = latest[0]["batch_id"] if latest else None
        others = [r["last_loaded_at"] for r in (*latest, None, None)[:2] if r is not None]
        stamp = T.TimestampNTZType()
        other = F.when(F.col("batch_id").eqNullSafe(F.lit(newest)), F.lit(others[1] if len(others) > 1 else None).cast(stamp)) \
            .otherwise(F.lit(others[0] if others else None).cast(stamp))
        complete = F.coalesce(F.col("seen_at") < other, F.lit(False)) | (F.col("first_epoch") <= F.lit(-1 if ended is None else ended))
        return batches.filter(complete).select("batch_id", F.col(f"first.{RULE_COLUMN}").alias(RULE_COLUMN))

    def history(self) -> DataFrame:
        """The rows of all complete batches that break no rule."""
        accepted = self._complete_batches().filter(F.col(RULE_COLUMN).isNull()).select("batch_id")
        return (read_epochs(self.spark, self._folder("staging"), HISTORY_SCHEMA)
                .join(accepted, "batch_id", "left_semi").select(*HISTORY_COLUMNS))

    def rejected(self) -> DataFrame:
        """Rejected batch ids with the first rule they broke."""
        return self._complete_batches().filter(F.col(RULE_COLUMN).isNotNull())


def visit_stream_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the visit log through the batch guard until caught up; return the history table.

    A second call with the same ``folder`` reads only files that are new since the first.
    """
    t = ClinicTables(spark, data_dir)
    job = VisitIngest(spark, folder or new_work_dir(spark, "visit_stream_ingest"), t.patients, t.vet_staff)
    run_available(job.start(data_dir, file_glob="visit_log*.parquet"))
    job.finish()
    return job.history()
