"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, AQE for runtime re-planning
# (coalescing small shuffles, splitting skewed join partitions) and Arrow for
# the few grouped pandas functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "marketflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings marketflow expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` so that on a cluster every
    executor sees it; a machine-local temporary folder would be lost with the
    executor that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so a fresh local folder is shared by
        # every task; it is only chosen when the session names none.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketflow-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/marketflow/{job}/{uuid.uuid4().hex}"


def cpu_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy, byte-light shuffles (windows, grouped pandas).

    An explicit count keeps adaptive execution from coalescing such a shuffle
    into a few tasks just because its bytes are small.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
