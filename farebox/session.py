"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "farebox") -> SparkSession:
    """A session with adaptive execution on and a UTC session zone.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; every calculation in this library is
    zone-free, and UTC only affects how instants are displayed.  Streaming
    state (every distinct reading seen) lives in RocksDB, off the JVM heap."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job state under the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    return f"{base.rstrip('/')}/farebox/{name}-{uuid.uuid4().hex}"
