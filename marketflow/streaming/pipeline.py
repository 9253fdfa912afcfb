"""Continuous ingest, bars and features with Structured Streaming.

* ``pages_to_candles``: kline responses -> new candles, first fetched wins.
* ``tick_candles``: trades -> one-minute candles with an event-time watermark;
  a minute is emitted once the watermark passes its end.
* ``candles_to_bars``: landed candles -> dollar bars, and with ``horizons``
  also -> feature rows.  A bar is finished once its closing candle is older than the
  watermark (newest open time seen minus the lateness allowance), so no
  earlier candle can still arrive.  Each batch leaves one begun bar per coin,
  the candles within the allowance and, for features, the bars of the longest
  lookback; the next batch reads only these, however long the history.

Every sink is a micro-batch table (see ``streaming.tables``) and every query
checkpoints its progress, so a stopped query resumes where it left off.
``close_*`` functions finish open minutes and bars once the input has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.operators import features as FT
from marketflow.operators.bars import dollar_bars
from marketflow.operators.indicators import lookback_bars
from marketflow.operators.refresh import no_features, reached
from marketflow.operators.series import CHUNK_MINUTES, candles_from_ticks
from marketflow.schemas import (BAR_COLUMNS, BAR_SCHEMA, CANDLE_COLUMNS, CANDLE_SCHEMA, DEC_SQL,
                                DEFAULT_THRESHOLD, HORIZONS)
from marketflow.sources import klines as K
from marketflow.sources.tables import landed_candles
from marketflow.streaming.tables import last_batch, read_batch, read_before, write_batch

# Candle lateness covered by the bar stream: a backfill chunk may land newest minute first, and a day to spare.
DEFAULT_ALLOWANCE = dt.timedelta(minutes=CHUNK_MINUTES, days=1)
DEFAULT_TICK_LATENESS = "7 hours"


# ------------------------------------------------------------------ pages

def pages_to_candles(pages: DataFrame, stored: DataFrame, added: str, quarantine: str,
                     checkpoint: str, trigger: dict | None = None):
    """Start a query appending parsed page candles whose key is not stored yet."""
    spark = pages.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = K.parse_kline_pages(batch)
        write_batch(rejects, quarantine, batch_id)
        earlier = read_before(spark, added, CANDLE_SCHEMA, batch_id).select("coin", "open_time")
        known = stored.select("coin", "open_time").unionByName(earlier)
        fresh = K.first_fetched(rows).join(known, ["coin", "open_time"], "left_anti")
        write_batch(fresh.select(*CANDLE_COLUMNS), added, batch_id)

    return (pages.writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ------------------------------------------------------------------ ticks

def _newest_minus(ticks: DataFrame, lateness: str):
    """The watermark of the ticks seen so far: the highest ``ts`` minus the lateness allowance (null without ticks)."""
    return F.lit(ticks.agg(F.max("ts") - F.expr(f"INTERVAL {lateness}")).first()[0])


def _minute_end(ts: str = "ts"):
    return F.date_trunc("minute", ts) + F.expr("INTERVAL 1 MINUTE")


def tick_candles(ticks: DataFrame, store: str, checkpoint: str,
                 lateness: str = DEFAULT_TICK_LATENESS, trigger: dict | None = None):
    """Start a query emitting one-minute candles once the watermark passes each minute.

    Ticks of open minutes are kept in a table, not in executor memory, so a batch may hold any amount of
    backlog.  A repeat has its trade's ``ts``: it meets the trade in an open minute, or is late itself.
    """
    spark = ticks.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        waiting = read_batch(spark, f"{store}/open_ticks", ticks.schema, batch_id - 1)
        passed = _newest_minus(waiting, lateness)
        seen = waiting.unionByName(batch.where(passed.isNull() | (_minute_end() > passed)))
        mark = _newest_minus(seen, lateness)
        write_batch(candles_from_ticks(seen.where(_minute_end() <= mark)), f"{store}/candles", batch_id)
        write_batch(seen.where(_minute_end() > mark), f"{store}/open_ticks", batch_id)

    return (ticks.writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def close_tick_candles(spark: SparkSession, schema: T.StructType, store: str) -> None:
    """After the input ends: emit the minutes the watermark has not passed yet.

    These rows take the number of the next batch, which writes over them if more input comes.
    """
    streamed = last_batch(spark, f"{store}/open_ticks")
    if last_batch(spark, f"{store}/closed") > streamed:
        return
    write_batch(candles_from_ticks(read_batch(spark, f"{store}/open_ticks", schema, streamed)), f"{store}/candles", streamed + 1)
    write_batch(spark.range(1), f"{store}/closed", streamed + 1)


# ---------------------------------------------------------- bars, features

# The bar a coin has begun, rolled up into one candle, with the number of its last finished bar (null: none yet)
# and the newest candle taken in.
_BEGUN_SCHEMA = T.StructType([*CANDLE_SCHEMA.fields, T.StructField("last_idx", T.LongType()),
                              T.StructField("taken_until", T.TimestampType())])


def _not_taken(candles: DataFrame, begun: DataFrame) -> DataFrame:
    """Candles newer than those that their coin's bars already hold."""
    return (candles.join(begun.select("coin", "taken_until"), "coin", "left")
            .where("taken_until is null or open_time > taken_until").select(*CANDLE_COLUMNS))


def _waiting(spark, store: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Each coin's begun bar after ``batch_id``, and the candles that were still too new for a bar."""
    begun = read_batch(spark, f"{store}/begun", _BEGUN_SCHEMA, batch_id)
    return begun, _not_taken(read_batch(spark, f"{store}/candles", CANDLE_SCHEMA, batch_id), begun)


def _finished(begun: DataFrame, candles: DataFrame, threshold) -> DataFrame:
    """Bars that ``candles`` complete, continuing each coin's begun bar and numbering."""
    bars = dollar_bars(begun.select(*CANDLE_COLUMNS).unionByName(candles), threshold)
    return (bars.join(begun.select("coin", "last_idx"), "coin", "left")
            .withColumn("idx", F.col("idx") + F.coalesce(F.col("last_idx") + 1, F.lit(0))).select(*BAR_COLUMNS))


def _begun(begun: DataFrame, candles: DataFrame, finished: DataFrame) -> DataFrame:
    """Each coin's begun bar once ``candles`` are taken in and ``finished`` bars are stored.

    It starts with the candle that closed the bar before, whose notional doesn't count again.
    """
    last = finished.groupBy("coin").agg(F.max("idx").alias("new_idx"), F.max("end_time").alias("closed_at"))
    taken = candles.withColumn("last_idx", F.lit(None).cast("long")).withColumn("taken_until", F.col("open_time"))
    rest = begun.unionByName(taken).join(last, "coin", "left").where("closed_at is null or open_time >= closed_at")
    notional = F.when(F.col("open_time") == F.col("closed_at"), F.lit(0).cast(DEC_SQL)).otherwise(F.col("quote_asset_volume"))
    values = {"open_value": F.min_by("open_value", "open_time"), "close_value": F.max_by("close_value", "open_time"),
              "high": F.max("high"), "low": F.min("low"), "quote_asset_volume": F.sum(notional), "open_time": F.min("open_time"),
              "last_idx": F.coalesce(F.max("new_idx"), F.max("last_idx")), "taken_until": F.max("taken_until")}
    names = [f for f in _BEGUN_SCHEMA if f.name != "coin"]
    return rest.groupBy("coin").agg(*[values.get(f.name, F.sum(f.name)).cast(f.dataType).alias(f.name) for f in names])


def bar_step(spark, batch: DataFrame, store: str, batch_id: int, threshold, allowance) -> None:
    """Take in a batch of landed candles and append the bars closed by candles older than the watermark.

    Only what the last batch left is read again: one begun bar per coin and the candles within ``allowance``.
    """
    begun, waiting = _waiting(spark, store, batch_id - 1)
    fresh = _not_taken(landed_candles(batch), begun).join(waiting.select("coin", "open_time"), ["coin", "open_time"], "left_anti")
    write_batch(waiting.unionByName(fresh), f"{store}/candles", batch_id)
    candles = read_batch(spark, f"{store}/candles", CANDLE_SCHEMA, batch_id)
    newest = candles.select("open_time").union(begun.select("taken_until")).agg(F.max("open_time")).first()[0]
    final = candles.where("false") if newest is None else candles.where(F.col("open_time") <= F.lit(newest - allowance))
    write_batch(_finished(begun, final, threshold), f"{store}/bars", batch_id)
    write_batch(_begun(begun, final, read_batch(spark, f"{store}/bars", BAR_SCHEMA, batch_id)), f"{store}/begun", batch_id)


def feature_step(spark, store: str, batch_id: int, horizons) -> DataFrame:
    """Append feature rows of every bar whose label bar came with this batch; returns the bars that later batches look back on."""
    earlier = read_batch(spark, f"{store}/recent_bars", BAR_SCHEMA, batch_id - 1)
    fresh = read_batch(spark, f"{store}/bars", BAR_SCHEMA, batch_id)
    bars = earlier.unionByName(fresh)
    # Every earlier batch wrote all rows it could: up to the last bar that had a label.
    done = (earlier.groupBy("coin").agg(F.max("idx").alias("last"))
            .select("coin", F.explode(F.array(*[F.lit(int(a)) for a in horizons])).alias("aggregation"), "last")
            .select("coin", "aggregation", (F.col("last") - F.col("aggregation")).alias("idx"))
            .where(F.col("idx") >= lookback_bars(F.col("aggregation"))))
    within = reached(fresh, horizons)
    grown = bars.join(fresh.select("coin").distinct(), "coin", "left_semi")
    write_batch(FT.extend_features(grown, done, within) if within else no_features(bars), f"{store}/features", batch_id)
    last = bars.groupBy("coin").agg(F.max("idx").alias("last"))
    span = lookback_bars(max(horizons)) + max(horizons)
    return bars.join(last, "coin").where(F.col("idx") > F.col("last") - span).select(*BAR_COLUMNS)


def candles_to_bars(candles: DataFrame, store: str, checkpoint: str,
                    threshold=DEFAULT_THRESHOLD, allowance=DEFAULT_ALLOWANCE,
                    horizons=None, trigger: dict | None = None):
    """Start a query maintaining the bar table (and features if ``horizons``) under ``store``."""
    spark = candles.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        bar_step(spark, batch, store, batch_id, threshold, allowance)
        if horizons:
            write_batch(feature_step(spark, store, batch_id, horizons), f"{store}/recent_bars", batch_id)

    return (candles.writeStream.foreachBatch(step)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def close_bars(spark: SparkSession, store: str, threshold=DEFAULT_THRESHOLD, horizons=None) -> None:
    """After the input ends: finish every bar the landed candles complete.

    These rows take the number of the next batch, which writes over them if more input comes.
    """
    streamed = last_batch(spark, f"{store}/begun")
    if last_batch(spark, f"{store}/closed") > streamed:
        return
    begun, waiting = _waiting(spark, store, streamed)
    write_batch(_finished(begun, waiting, threshold), f"{store}/bars", streamed + 1)
    if horizons:
        feature_step(spark, store, streamed + 1, horizons)
    write_batch(spark.range(1), f"{store}/closed", streamed + 1)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every row a streaming job has written to the micro-batch table at ``path``."""
    return read_before(spark, path, schema)


__all__ = ["pages_to_candles", "tick_candles", "close_tick_candles", "candles_to_bars",
           "close_bars", "read_table", "HORIZONS"]
