"""Repair stored bars and features after candles arrived late.

A late candle shifts where the bars after it end, but only until an old and a new bar end at the same candle
again: from there on both agree and the old bars only need new numbers.  So each coin's bars are rebuilt from its
last bar before the first late candle up to that meeting, and only feature rows that look at a rebuilt bar are
computed again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators import features as FT
from marketflow.operators.bars import dollar_bars
from marketflow.operators.incremental import extend_bars
from marketflow.operators.indicators import lookback_bars
from marketflow.operators.refresh import no_features, reached
from marketflow.schemas import BAR_COLUMNS, BAR_SCHEMA, CANDLE_SCHEMA, DEFAULT_THRESHOLD, FEATURE_COLUMNS, FEATURE_SCHEMA, HORIZONS
from marketflow.session import run_dir
from marketflow.sources.cycles import CycleStore
from marketflow.sources.sinks import write_table

FIRST_REACH = dt.timedelta(days=1)   # how far past the last late candle the first attempt reads
GROWTH = 4                           # later attempts, for coins whose bars have not met yet, read this much further
MAX_BROADCAST_RUNS = 1_000_000       # above this many runs of bars, tables are shuffled to meet them
REPLACED_COLUMNS = [*FEATURE_COLUMNS[:3], "old_idx", *FEATURE_COLUMNS[3:]]


def rebuilt_ranges(old_bars: DataFrame, candles: DataFrame, late: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """New bars where late candles changed the walk, and per coin the range of old bars that they replace.

    The ranges have ``coin``, ``after_idx`` (last old bar before the range, -1 if none), ``met_idx`` (the old bar
    with which it ends, null if it reaches the end of the coin's history) and ``shift`` (what later old numbers gain).
    """
    spark = candles.sparkSession
    kept = lambda df, name: write_table(df, run_dir(spark, name))
    span = late.groupBy("coin").agg(F.min("open_time").alias("first_late"), F.max("open_time").alias("last_late"))
    before = old_bars.join(span, "coin").where("end_time < first_late").groupBy("coin").agg(
        F.max_by(F.struct("idx", "end_time"), "idx").alias("b"))
    last = candles.join(span.select("coin"), "coin", "left_semi").groupBy("coin").agg(
        F.min("open_time").alias("first_candle"), F.max("open_time").alias("last_candle"))
    waiting = kept(span.join(before, "coin", "left").join(last, "coin").select(
        "coin", "last_late", "last_candle", F.col("b.idx").alias("idx"), F.col("b.end_time").alias("end_time"),
        F.coalesce("b.end_time", "first_candle").alias("start")), "waiting")
    reach, bars, ranges = FIRST_REACH, [], []
    while True:
        start = waiting.agg(F.min("start")).first()[0]
        if start is None:
            break
        until = F.col("last_late") + F.lit(reach)
        read = (candles.where(F.col("open_time") >= F.lit(start)).join(waiting.select("coin", "last_late", "start"), "coin")
                .where((F.col("open_time") >= F.col("start")) & (F.col("open_time") <= until)).select(*candles.columns))
        fresh = kept(extend_bars(waiting.where("idx is not null").select("coin", "idx", "end_time"), read, threshold), "fresh")
        old_ends = old_bars.select("coin", "end_time", F.col("idx").alias("old"))
        met = fresh.join(old_ends, ["coin", "end_time"]).join(waiting.select("coin", "last_late"), "coin").where(
            "end_time > last_late").groupBy("coin").agg(F.min(F.struct("idx", "old")).alias("m"))
        state = kept(waiting.join(met, "coin", "left").withColumn(
            "done", F.col("m").isNotNull() | (until >= F.col("last_candle"))), "met")
        done = state.where("done").select(
            "coin", F.coalesce("idx", F.lit(-1)).cast("long").alias("after_idx"), F.col("m.old").alias("met_idx"),
            (F.col("m.idx") - F.col("m.old")).alias("shift"))
        ranges.append(done)
        bars.append(fresh.join(done, "coin").where("met_idx is null or idx <= met_idx + shift").select(*BAR_COLUMNS))
        waiting = state.where("not done").select(*waiting.columns)
        reach *= GROWTH
    if not bars:
        return (spark.createDataFrame([], BAR_SCHEMA),
                spark.createDataFrame([], "coin string, after_idx long, met_idx long, shift long"))
    return reduce(DataFrame.union, bars), reduce(DataFrame.union, ranges)


def repaired_bars(old_bars: DataFrame, rebuilt: DataFrame, ranges: DataFrame) -> DataFrame:
    """The whole bar table under its new numbers, with ``old_idx``: null where no old bar is equal."""
    values = [c for c in BAR_COLUMNS if c not in ("coin", "idx", "open_time", "end_time")]
    ranges = F.broadcast(ranges)   # one row per coin
    inside = old_bars.join(ranges, "coin").where("idx > after_idx and (met_idx is null or idx <= met_idx)")
    # A coin has one bar at most between two given candles.
    old = inside.select("coin", "open_time", "end_time", F.col("idx").alias("old"), F.struct(*values).alias("was"))
    compared = rebuilt.join(old, ["coin", "open_time", "end_time"], "left").select(
        *BAR_COLUMNS, F.when(F.struct(*values) == F.col("was"), F.col("old")).alias("old_idx"))
    outside = old_bars.join(ranges, "coin", "left").where("after_idx is null or idx <= after_idx or idx > met_idx").withColumn(
        "old_idx", F.col("idx")).withColumn("idx", F.col("idx") + F.when(F.col("idx") > F.col("met_idx"), F.col("shift")).otherwise(0))
    return outside.select(*BAR_COLUMNS, "old_idx").union(compared)


def bar_runs(bars: DataFrame) -> DataFrame:
    """All bars as runs of neighbours that gained the same on their old numbers: ``coin``, ``lo``, ``hi`` and ``shift``.

    ``shift`` is null for runs of bars without an equal old one.  Neighbouring bars share a candle, so two kept
    neighbours were neighbours before too and are in one run.
    """
    gained = bars.select("coin", "idx", (F.col("idx") - F.col("old_idx")).alias("shift"))
    place = F.col("idx") - F.row_number().over(Window.partitionBy("coin", "shift").orderBy("idx"))
    runs = gained.withColumn("run", place).groupBy("coin", "shift", "run").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    runs = write_table(runs.drop("run"), run_dir(bars.sparkSession, "bar_runs"))
    return F.broadcast(runs) if runs.count() <= MAX_BROADCAST_RUNS else runs


def _looking_at_changes(rows: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Feature rows that look at a changed bar (``how="left_semi"``) or at none (``"left_anti"``)."""
    a = F.col("f.aggregation")
    touches = (F.col("f.coin") == F.col("r.coin")) & F.col("f.idx").between(F.col("r.lo") - a, F.col("r.hi") + lookback_bars(a))
    return rows.alias("f").join(runs.where("shift is null").alias("r"), touches, how)


def replaced_features(bars: DataFrame, runs: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Feature rows that look at a changed bar, computed from the bars around the changes only."""
    parts = []
    around = runs.where("shift is null").groupBy("coin").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    for a in reached(bars, horizons):
        back = lookback_bars(a)
        near = bars.join(F.broadcast(around), "coin").where(F.col("idx").between(F.col("lo") - a - back, F.col("hi") + back + a))
        parts.append(_looking_at_changes(FT.feature_table(near.select(*BAR_COLUMNS), (a,)), runs, "left_semi"))
    rows = reduce(DataFrame.union, parts) if parts else no_features(bars)
    return (rows.join(runs, "coin").where("idx between lo and hi")
            .withColumn("old_idx", F.col("idx") - F.col("shift")).select(*REPLACED_COLUMNS))


def kept_features(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Old feature rows that look at no changed bar, under their bars' new numbers."""
    moved = (features.join(runs.where("shift is not null"), "coin").where("idx between lo - shift and hi - shift")
             .withColumn("idx", F.col("idx") + F.col("shift")).select(*FEATURE_COLUMNS))
    return _looking_at_changes(moved, runs, "left_anti")


def set_up(store: CycleStore, candles: DataFrame, threshold: float = DEFAULT_THRESHOLD, horizons=HORIZONS) -> None:
    """First cycle: store clean candles with all their bars and feature rows."""
    candles = store.add("candles", candles)
    bars = store.add("bars", dollar_bars(candles, threshold))
    within = reached(bars, horizons)
    features = store.add("features", FT.feature_table(bars, within) if within else no_features(bars))
    store.commit(features.groupBy("coin").count())


def repair(store: CycleStore, landed: DataFrame, threshold: float = DEFAULT_THRESHOLD, horizons=HORIZONS) -> DataFrame:
    """Store those of the clean ``landed`` candles that are missing, and return every feature row that had to be replaced.

    Bars and features are stored whole in each cycle, kept rows under their new numbers.  ``old_idx`` is the former
    number of the row's bar, null if the bar changed.  Without late candles nothing is written and no row returned.
    """
    known = store.stored("candles", CANDLE_SCHEMA)
    late = store.add("candles", landed.join(known.select("coin", "open_time"), ["coin", "open_time"], "left_anti").select(*landed.columns))
    if late.isEmpty():
        return no_features(landed).withColumn("old_idx", F.lit(None).cast("long")).select(*REPLACED_COLUMNS)
    old_bars = store.latest("bars", BAR_SCHEMA)
    rebuilt, ranges = rebuilt_ranges(old_bars, store.with_new("candles", CANDLE_SCHEMA), late, threshold)
    bars = store.add("bars", repaired_bars(old_bars, rebuilt, ranges))
    runs = bar_runs(bars)
    kept = kept_features(store.latest("features", FEATURE_SCHEMA), runs).withColumn("replaced", F.lit(False))
    fresh = replaced_features(bars, runs, horizons).withColumn("replaced", F.lit(True))
    features = store.add("features", fresh.unionByName(kept, allowMissingColumns=True))
    replaced = features.where("replaced").select(*REPLACED_COLUMNS)
    store.commit(replaced.groupBy("coin").count())
    return replaced
