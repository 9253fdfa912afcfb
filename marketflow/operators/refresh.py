"""One cycle of the background job: new pages become candles, bars and feature rows.

The commit of each cycle keeps every coin's first and last candle and its last bar.  The next cycle resumes from there and reads stored
candles only from the earliest time that a coin with new candles needs, so neither long histories nor halted coins cost anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.operators import features as FT
from marketflow.operators.bars import dollar_bars
from marketflow.operators.incremental import extend_bars
from marketflow.operators.indicators import MA_SIZES
from marketflow.schemas import BAR_SCHEMA, CANDLE_SCHEMA, DEFAULT_THRESHOLD, FEATURE_SCHEMA, HORIZONS
from marketflow.sources.cycles import CycleStore
from marketflow.sources.klines import new_candles

TIMES = ["first_open_time", "last_open_time", "last_end_time"]


def report_schema(horizons=HORIZONS) -> T.StructType:
    counts = ["new_candles", "new_bars", *[f"new_features_{a}" for a in horizons]]
    return T.StructType([T.StructField("coin", T.StringType()), *[T.StructField(c, T.LongType()) for c in counts],
                         T.StructField("last_idx", T.LongType()), *[T.StructField(t, T.TimestampType()) for t in TIMES]])


def cycle_report(before: DataFrame, candles: DataFrame, bars: DataFrame, features: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Rows added per coin, and where each coin stands afterwards; ``before`` is the last cycle's report."""
    added = (candles.groupBy("coin").agg(F.count("*").alias("new_candles"), F.min("open_time").alias("first"), F.max("open_time").alias("last"))
             .join(bars.groupBy("coin").agg(F.count("*").alias("new_bars"), F.max("idx").alias("idx"), F.max("end_time").alias("end")), "coin", "full")
             .join(features.groupBy("coin").pivot("aggregation", list(horizons)).agg(F.count("idx")), "coin", "full"))
    schema = report_schema(horizons)
    values = {"coin": F.col("coin"), "last_idx": F.coalesce("idx", "last_idx"), "last_end_time": F.coalesce("end", "last_end_time"),
              "first_open_time": F.least("first", "first_open_time"), "last_open_time": F.greatest("last", "last_open_time"),
              "new_candles": F.col("new_candles"), "new_bars": F.col("new_bars"),
              **{f"new_features_{a}": F.col(str(a)) for a in horizons}}
    joined = before.select("coin", "last_idx", *TIMES).join(added, "coin", "full")
    return joined.select(*[(F.coalesce(values[f.name], F.lit(0)) if f.name.startswith("new_") else values[f.name])
                           .cast(f.dataType).alias(f.name) for f in schema])


def no_features(bars: DataFrame) -> DataFrame:
    return bars.sparkSession.createDataFrame([], FEATURE_SCHEMA)


def reached(bars: DataFrame, horizons) -> list[int]:
    """Horizons for which some coin has enough bars for a labelled feature row; the others need no plan."""
    last = bars.agg(F.max("idx")).first()[0]
    return [a for a in horizons if last is not None and last >= (MA_SIZES[-1] + 1) * a]


def set_up(store: CycleStore, candles: DataFrame, threshold: float = DEFAULT_THRESHOLD, horizons=HORIZONS) -> DataFrame:
    """First cycle: store clean candles with all their bars and feature rows."""
    candles = store.add("candles", candles)
    bars = store.add("bars", dollar_bars(candles, threshold))
    within = reached(bars, horizons)
    features = store.add("features", FT.feature_table(bars, within) if within else no_features(bars))
    return store.commit(cycle_report(store.last_commit(report_schema(horizons)), candles, bars, features, horizons))


def needed_candles(store: CycleStore, state: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and new candles of coins with new ones, from the earliest last bar's end among them."""
    touched = fresh.groupBy("coin").agg(F.min("open_time").alias("first_new"))
    resume = F.coalesce("last_end_time", F.least("first_open_time", "first_new"))
    bound = touched.join(state, "coin", "left").agg(F.min(resume)).first()[0]
    candles = store.with_new("candles", CANDLE_SCHEMA)
    recent = candles.where("false") if bound is None else candles.where(F.col("open_time") >= F.lit(bound))
    return recent.join(touched.select("coin"), "coin", "left_semi")


def refresh(store: CycleStore, pages: DataFrame, threshold: float = DEFAULT_THRESHOLD, horizons=HORIZONS) -> DataFrame:
    """Take in ``pages`` and extend all three tables; one row per coin with what it gained and where it stands.

    Pages seen before add nothing.  Rejected pages and rows go to the table ``quarantine`` once.  A candle from before its coin's last bar is
    stored but changes no bar.
    """
    state = store.last_commit(report_schema(horizons))
    fresh, rejects = new_candles(pages, store.stored("candles", CANDLE_SCHEMA))
    fresh = store.add("candles", fresh)
    known = store.stored("quarantine", rejects.schema).select("page_id", F.coalesce("row_no", F.lit(-1)).alias("place"))
    place = F.coalesce("row_no", F.lit(-1))
    store.add("quarantine", rejects.withColumn("place", place).join(known, ["page_id", "place"], "left_anti").select(*rejects.columns))

    last_bars = state.where("last_idx is not null").select("coin", F.col("last_idx").alias("idx"), F.col("last_end_time").alias("end_time"))
    bars = store.add("bars", extend_bars(last_bars, needed_candles(store, state, fresh), threshold))
    grown = bars.select("coin").distinct()
    own = lambda rows: rows.join(grown, "coin", "left_semi")
    within = reached(bars, horizons)
    features = store.add("features", FT.extend_features(
        own(store.with_new("bars", BAR_SCHEMA)), own(store.stored("features", FEATURE_SCHEMA)), within) if within else no_features(bars))
    return store.commit(cycle_report(state, fresh, bars, features, horizons))
