"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # PySpark otherwise records the Python call site of every column function,
    # several JVM round trips each, which dominates building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int = 8, app_name: str = "ledgerstar", extra: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``.  Only when the session leaves it unset (a
    local run) is a folder under the session's warehouse used instead; a cluster
    without the setting is refused, since its executors may share no other folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = os.path.join(_strip_file_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    import uuid

    return os.path.join(checkpoint_dir(spark), "ledgerstar", f"{job}-{uuid.uuid4().hex[:12]}")


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back, which cuts its lineage:
    later stages, also those that rerun after an executor is lost, read the files."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
