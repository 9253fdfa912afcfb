"""Table sinks: full writes, idempotent appends, replacement and CSV snapshots.

Every sink writes to a shared folder and reads the result back, which also
cuts the lineage: a lost executor then costs a re-read of Parquet rather than
a recomputation of the whole upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a written table (Parquet or CSV folder) is present at ``path``."""
    return _exists(spark, path) and _exists(spark, f"{path}/_SUCCESS")


def write_table(df: DataFrame, path: str, sort_by=None, partition_by=None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back with the same schema.

    ``sort_by`` orders rows inside each file so that min/max statistics let
    later key filters skip row groups.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing is stored yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, keys: list[str], staging: str) -> DataFrame:
    """Append rows whose key is not stored yet; the first write wins.

    ``df`` must already hold one row per key.  The new rows are materialised at
    ``staging`` before the append, so the returned frame keeps describing this
    run's additions after the stored table has grown.  Replaying the same input
    appends nothing.  One writer per table is assumed (Parquet has no MERGE).
    """
    spark = df.sparkSession
    stored = read_or_empty(spark, path, df.schema)
    fresh = df.join(stored.select(*keys), keys, "left_anti")
    added = write_table(fresh, staging, sort_by=keys)
    added.write.mode("append").parquet(path)
    return added


def replace_table(df: DataFrame, path: str, partition_by=("coin",)) -> DataFrame:
    """Full refresh of a table, partitioned by coin."""
    return write_table(df, path, partition_by=list(partition_by))


def csv_snapshot(compute, path: str, schema: T.StructType, spark: SparkSession) -> DataFrame:
    """Read the CSV snapshot at ``path`` if present, else compute, save and return it.

    The snapshot has a header and is read back by column name with the
    declared schema, so no column can shift.
    """
    if not table_exists(spark, path):
        df = compute()
        (df.select(*schema.fieldNames()).write.mode("overwrite")
         .option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .csv(path))
    back = (spark.read.option("header", True).option("enforceSchema", False)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .schema(schema).csv(path))
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def to_json_records(df: DataFrame, keep=()) -> DataFrame:
    """One JSON object per row in column ``record``, keeping ``keep`` columns beside it."""
    return df.select(*keep, F.to_json(F.struct(*[c for c in df.columns])).alias("record"))
