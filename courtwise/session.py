"""Spark session settings and the shared working folder.

Jobs that cut lineage or publish tables write below the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must
be shared storage; only a local session may fall back to a fresh folder
of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package relies on: ANSI semantics, a zone-free
# clock, adaptive execution with skew handling and runtime broadcasts
# decided from measured shuffle sizes.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[8]", app: str = "courtwise", **conf: str) -> SparkSession:
    """Create or return a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {
        **RECOMMENDED_CONF,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own,
    registered as its checkpoint folder. A cluster session without it is
    an error: a machine-local folder would not survive a lost executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="courtwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base}/courtwise/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can list the folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
