"""Dollar bars: group one-minute candles until traded notional passes a threshold.

Bar rule, per coin in time order: add each candle's ``quote_asset_volume`` to a
running total; the candle that makes the total strictly greater than the
threshold closes the bar and the total restarts from zero (the overshoot is
dropped).  By default the next bar starts *at* the closing candle, so that
candle counts in both bars' times, prices and sums, but only in the first
bar's running total.  ``share_boundary=False`` starts the next bar after it.
The unfinished last bar is never emitted.

Where each bar ends depends on where the previous one ended, so no window
function expresses it.  The boundary scan is the only Python step: grouped
pandas functions over three narrow columns per candle (coin, minute, notional
as exact integer units), run per coin and day (see ``bar_scan``), so a coin
with a long history spreads over many tasks.  Everything else (join back to
the candles, OHLCV roll-up) stays in Catalyst.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.operators import bar_scan as scan
from marketflow.schemas import BAR_COLUMNS, DEC_SQL, DEFAULT_THRESHOLD
from marketflow.session import cpu_partitions

# The scan functions travel to Python workers by value with the grouped
# functions, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(scan)

# Notional is scanned as integers in units of 1e-8, the scale of decimal(24,8),
# so the strict comparison with the threshold is exact.
UNITS = 10 ** 8

# Candles are scanned in chunks of this many minutes per coin (one day), so no
# task holds more than a day of one coin, however long its history.
DEFAULT_CHUNK_MINUTES = 1440

_SCAN_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("t_us", T.LongType()),
    T.StructField("bar_idx", T.LongType()),
    T.StructField("closes", T.BooleanType()),
    T.StructField("running_units", T.LongType()),
])

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("lo", T.ArrayType(T.LongType())),
    T.StructField("hi", T.ArrayType(T.LongType())),
    T.StructField("count", T.ArrayType(T.LongType())),
    T.StructField("end", T.ArrayType(T.LongType())),
    T.StructField("passthrough", T.ArrayType(T.BooleanType())),
])

_START_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("start_units", T.LongType()),
    T.StructField("bar_offset", T.LongType()),
])


def _summarise_chunks(threshold_units: int, newest_first: bool):
    """Grouped function: one summary row per (coin, chunk)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t_us", ascending=not newest_first, kind="stable")
        summary = scan.summarise(pdf["units"].to_numpy(dtype=np.int64), threshold_units)
        return pd.DataFrame({"coin": [pdf["coin"].iloc[0]], "chunk": [int(pdf["chunk"].iloc[0])],
                             **{k: [v] for k, v in summary.items()}})
    return run


def _resolve_starts(newest_first: bool):
    """Grouped function over one coin's chunk summaries (one small row per chunk)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk", ascending=not newest_first, kind="stable")
        rows = [{k: pdf[k].iloc[i] for k in ("lo", "hi", "count", "end", "passthrough")}
                for i in range(len(pdf))]
        starts = scan.resolve(rows)
        return pd.DataFrame({
            "coin": pdf["coin"].to_numpy(),
            "chunk": pdf["chunk"].to_numpy(dtype=np.int64),
            "start_units": np.array([s for s, _ in starts], dtype=np.int64),
            "bar_offset": np.array([o for _, o in starts], dtype=np.int64),
        })
    return run


def _scan_chunks(threshold_units: int, newest_first: bool):
    """Grouped function: the bar walk of one (coin, chunk) from its resolved start."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t_us", ascending=not newest_first, kind="stable")
        start = int(pdf["start_units"].iloc[0])
        offset = int(pdf["bar_offset"].iloc[0])
        bar, closes, running, _ = scan.walk(pdf["units"].to_numpy(dtype=np.int64),
                                            threshold_units, start)
        return pd.DataFrame({
            "coin": pdf["coin"].to_numpy(),
            "t_us": pdf["t_us"].to_numpy(dtype=np.int64),
            "bar_idx": bar + offset,
            "closes": closes,
            "running_units": running,
        })
    return run


def bar_assignment(candles: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   newest_first: bool = False,
                   chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Per candle: the bar it closes or falls into, whether it closes it, and the running total.

    ``running_total`` is the total after adding this candle, before any reset.
    A closing candle also opens bar ``bar_idx + 1`` when boundaries are shared.
    Candles after the last closing candle carry the idx of the unfinished bar.

    Each coin's candles are cut into chunks of ``chunk_minutes``.  Three passes
    keep every group small: chunks are summarised in parallel as functions of
    their starting total, each coin's summaries (one row per chunk) are chained
    to give every chunk its starting total and bar offset, and each chunk is
    then walked from that start.  Only three narrow columns per candle enter
    Python; the roll-up into bars stays in Catalyst.
    """
    threshold_units = int(round(float(threshold) * UNITS))
    chunk_us = int(chunk_minutes) * 60 * 1_000_000
    t_us = F.unix_micros("open_time")
    narrow = candles.select(
        "coin",
        t_us.alias("t_us"),
        (F.col("quote_asset_volume").cast(DEC_SQL) * F.lit(UNITS)).cast("long").alias("units"),
        F.floor(t_us / F.lit(chunk_us)).cast("long").alias("chunk"),
    ).repartition(cpu_partitions(candles.sparkSession), "coin", "chunk")
    summaries = narrow.groupBy("coin", "chunk").applyInPandas(
        _summarise_chunks(threshold_units, newest_first), schema=_SUMMARY_SCHEMA)
    starts = summaries.groupBy("coin").applyInPandas(
        _resolve_starts(newest_first), schema=_START_SCHEMA)
    scanned = narrow.join(starts, ["coin", "chunk"]).groupBy("coin", "chunk").applyInPandas(
        _scan_chunks(threshold_units, newest_first), schema=_SCAN_SCHEMA)
    return scanned.select(
        "coin",
        F.timestamp_micros("t_us").alias("open_time"),
        "bar_idx",
        "closes",
        (F.col("running_units").cast("decimal(24,0)") / F.lit(UNITS)).cast(DEC_SQL)
        .alias("running_total"),
    )


def bars_from_assignment(candles: DataFrame, assignment: DataFrame,
                         share_boundary: bool = True,
                         newest_first: bool = False) -> DataFrame:
    """Roll candles up into complete bars given each candle's bar assignment."""
    joined = candles.join(
        assignment.select("coin", "open_time", "bar_idx", "closes"), ["coin", "open_time"])
    if share_boundary:
        ids = F.when(F.col("closes"), F.array("bar_idx", F.col("bar_idx") + 1)) \
               .otherwise(F.array("bar_idx"))
    else:
        ids = F.array("bar_idx")
    rows = joined.withColumn("idx", F.explode(ids))
    # Visit order: oldest first normally, newest first for a backwards walk.
    key = F.unix_micros("open_time")
    order = -key if newest_first else key
    closing = F.col("closes") & (F.col("bar_idx") == F.col("idx"))
    bars = rows.groupBy("coin", "idx").agg(
        F.min_by("open_time", order).alias("open_time"),
        F.max_by("open_time", order).alias("end_time"),
        F.min_by("open_value", order).alias("open_value"),
        F.max_by("close_value", order).alias("close_value"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.sum("taker_buy_base_asset_volume").alias("taker_buy_asset_volume"),
        F.max(closing).alias("complete"),
    )
    return (bars.where("complete")
            .select(
                "coin", "idx", "open_time", "end_time",
                F.col("open_value").cast(DEC_SQL).alias("open_value"),
                F.col("close_value").cast(DEC_SQL).alias("close_value"),
                F.col("high").cast(DEC_SQL).alias("high"),
                F.col("low").cast(DEC_SQL).alias("low"),
                F.col("volume").cast(DEC_SQL).alias("volume"),
                F.col("trades").cast("long").alias("trades"),
                F.col("taker_buy_asset_volume").cast(DEC_SQL).alias("taker_buy_asset_volume"),
            ))


def dollar_bars(candles: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                share_boundary: bool = True) -> DataFrame:
    """Complete dollar bars per coin, ``idx`` dense from 0."""
    assignment = bar_assignment(candles, threshold)
    return bars_from_assignment(candles, assignment, share_boundary)


def last_n(df: DataFrame, n: int, order_col: str = "open_time",
           partition_col: str = "coin") -> DataFrame:
    """Newest ``n`` rows per coin, with ``rank_desc`` 1 for the newest.

    Spark turns ``row_number() <= n`` into a per-partition group limit before
    the shuffle for small ``n``, so each task ships at most ``n`` rows per coin.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(partition_col).orderBy(F.col(order_col).desc())
    return (df.withColumn("rank_desc", F.row_number().over(w))
            .where(F.col("rank_desc") <= F.lit(int(n))))


def latest_bars(candles: DataFrame, n: int, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Dollar bars over each coin's newest ``n`` candles, walked newest first.

    A bar's ``open_time`` and ``open_value`` come from its newest candle and
    ``end_time``/``close_value`` from the older closing candle, so ``open_time``
    is later than ``end_time``.  ``idx`` 0 is the newest bar; the oldest,
    unfinished remainder is dropped.
    """
    newest = last_n(candles, n).drop("rank_desc")
    assignment = bar_assignment(newest, threshold, newest_first=True)
    return bars_from_assignment(newest, assignment, share_boundary=True, newest_first=True)


__all__ = ["bar_assignment", "bars_from_assignment", "dollar_bars", "last_n",
           "latest_bars", "BAR_COLUMNS"]
