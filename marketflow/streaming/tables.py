"""Micro-batch tables: one folder per batch id, rewritten whole when a batch replays.

Structured Streaming may replay the last micro-batch after a failure.  Each
batch therefore writes its output to ``<table>/batch=<id>`` with overwrite, and
reads earlier state only from folders with a smaller id, so a replay produces
and writes exactly the same rows again: no gap and no repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.sources.sinks import _exists

BATCH_COL = "batch"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={int(batch_id)}")


def read_before(spark: SparkSession, table: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """Rows of all batches before ``batch_id`` (all batches when None), without the batch column."""
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    df = spark.read.schema(full).option("basePath", table).parquet(table)
    if batch_id is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(int(batch_id)))
    return df.drop(BATCH_COL)


def read_batch(spark: SparkSession, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by one batch, without the batch column."""
    path = f"{table}/{BATCH_COL}={int(batch_id)}"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def last_batch(spark: SparkSession, table: str) -> int:
    """Highest batch id written to ``table`` (-1 when none)."""
    if not _exists(spark, table):
        return -1
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
           if s.getPath().getName().startswith(f"{BATCH_COL}=")]
    return max(ids, default=-1)
