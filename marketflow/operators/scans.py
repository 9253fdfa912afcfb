"""Skew-safe ordered scans: running sums and as-of lookups split by time bucket.

A window partitioned only by a key sends all rows of that key to one task, so
one hot account or coin would serialise the job.  Both scans here work in two
levels instead: the rows are partitioned by ``(key, time bucket)``, and a small
table with one row per key and bucket carries what earlier buckets contribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column,
                out: str, bucket: Column) -> DataFrame:
    """Inclusive running sum of ``value`` per ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` (a time bucket of the leading
    order column).  Rows are summed locally per (keys, bucket); bucket totals
    are chained per key on a table with one row per bucket.
    """
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    local = Window.partitionBy(*keys, "_b").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.sum("_v").over(local))
    totals = d.groupBy(*keys, "_b").agg(F.sum("_v").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    return (d.join(offsets, [*keys, "_b"])
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_b", "_v", "_local", "_off"))


def asof_latest(rows: DataFrame, marks: DataFrame, key: str, row_time: str, mark_time: str,
                value: str, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Attach to each row the latest mark with ``mark_time <= row_time`` and the same key.

    ``marks`` must hold one row per (key, mark_time).  Adds ``mark_ts`` and
    ``mark_<value>`` (null when there is none).  Marks sort before rows at equal
    times, so a mark at exactly the row's time counts.
    """
    mk = marks.select(F.col(key), F.col(mark_time).alias("_t"), F.col(value).alias("_val"))
    mk = mk.withColumn("_b", time_bucket("_t", seconds))
    rw = rows.withColumn("_t", F.col(row_time)).withColumn("_b", time_bucket("_t", seconds))

    # Carry: the last mark of all earlier buckets, per key and bucket.
    last_in_bucket = mk.groupBy(key, "_b").agg(
        F.max_by(F.struct("_t", "_val"), "_t").alias("_last"))
    bucket_keys = rw.select(key, "_b").distinct().unionByName(last_in_bucket.select(key, "_b")).distinct()
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (bucket_keys.join(last_in_bucket, [key, "_b"], "left")
             .select(key, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_prev")))

    # Within a bucket: marks and rows interleaved in time, marks first on ties.
    tagged_rows = rw.withColumn("_kind", F.lit(1)).withColumn("_m", F.lit(None).cast(
        "struct<_t:timestamp,_val:" + marks.schema[value].dataType.simpleString() + ">"))
    tagged_marks = mk.select(key, "_t", "_b", F.lit(0).alias("_kind"),
                             F.struct("_t", "_val").alias("_m"))
    both = tagged_rows.unionByName(tagged_marks, allowMissingColumns=True)
    w = Window.partitionBy(key, "_b").orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("_in", F.last("_m", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    joined = seen.join(carry, [key, "_b"], "left")
    best = F.coalesce(F.col("_in"), F.col("_prev"))
    return (joined.withColumn("mark_ts", best["_t"])
            .withColumn(f"mark_{value}", best["_val"])
            .drop("_t", "_b", "_kind", "_m", "_in", "_prev"))
