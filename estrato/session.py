"""Spark session settings for running the jobs, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app: str = "estrato"
) -> SparkSession:
    """A session configured for these jobs: adaptive execution (partition coalescing and skew
    splitting), UTC time zone, Arrow transfer, the RocksDB state store for streaming state
    that can outgrow memory, and no web UI. The master and the number of shuffle partitions stay as
    spark-submit or the environment sets them unless they are given."""
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    In local mode, where the machine's disk is the shared storage, a fresh folder is created and
    set when the setting is missing; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    base = configured or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="estrato-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
