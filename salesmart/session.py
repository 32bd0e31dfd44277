"""Spark session settings and the shared work folder.

The work folder holds checkpoints and tables that jobs write to cut
lineage or to publish results. It must be visible to every executor, so
it is taken from the session's ``spark.checkpoint.dir``; when that is not
set, a folder under ``spark.sql.warehouse.dir`` (the session's table
storage, shared on a cluster) is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime re-planning (skew splits,
# partition coalescing, broadcast conversion from measured sizes).
RECOMMENDED_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming de-duplication keeps one fingerprint per distinct row; RocksDB
    # keeps that state on local disk (checkpointed to shared storage) rather
    # than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by all executors.

    Reads ``spark.checkpoint.dir`` from the session. Falls back to a
    subfolder of the warehouse directory and registers it as the
    checkpoint directory so that ``DataFrame.checkpoint()`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        base = configured.rstrip("/")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
        base = f"{warehouse}/_salesmart_work"
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        # Spark Connect sessions have no SparkContext handle; checkpoints
        # there follow the session setting.
        if not configured:
            spark.conf.set("spark.checkpoint.dir", base)
        return base
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
