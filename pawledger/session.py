"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage or keep durable state (checkpoints, table versions,
streaming progress) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so it
survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every session of this library wants: ANSI arithmetic (overflow
# and bad casts raise, as the clinic's database does), adaptive execution with
# skew-join splitting, and UTC so that dates never shift.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes: many shuffle
# partitions that adaptive execution coalesces to about 256 MB each, larger
# input splits, a broadcast bound that still keeps dimension tables small,
# skew splitting, and RocksDB state stores for the streams, whose state grows
# with the number of owners and of recalled (pet, date) pairs.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pawledger", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    The SparkContext's checkpoint folder wins when it is set; otherwise the
    ``spark.checkpoint.dir`` setting is used and installed on the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random child folder; its parent is the shared root.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for durable state")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/pawledger/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result must be computed exactly once (global numbering,
    values read by two later stages) so that a retried task sees the same rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
