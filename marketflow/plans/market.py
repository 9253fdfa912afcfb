"""Jobs over the landed market tables: candle store, bars, features and ranges.

Each job takes ``(spark, data_dir, ...)``, reads the landed tables found in
``data_dir`` and returns a DataFrame.  Jobs that maintain a table write it
under a fresh folder of the shared folder (``spark.checkpoint.dir``), or under
``store`` when given, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import bars as B
from marketflow.operators import features as FT
from marketflow.operators import refresh as R
from marketflow.operators import repair as RP
from marketflow.operators import series as S
from marketflow.operators.incremental import extend_bars as _extend_bars
from marketflow.schemas import (BAR_COLUMNS, CANDLE_COLUMNS, FEATURE_COLUMNS, HORIZONS,
                                DEFAULT_THRESHOLD)
from marketflow.session import run_dir
from marketflow.sources import klines as K
from marketflow.sources import sinks
from marketflow.sources.cycles import CycleStore
from marketflow.sources.tables import candles as clean_candles
from marketflow.sources.tables import landed_candles as first_landed
from marketflow.sources.tables import read_table
from marketflow.functions.scalar import epoch_s_to_ts, iso_utc


def _store(spark, job, store):
    return store or run_dir(spark, job)


def bars_of(spark: SparkSession, data_dir: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return B.dollar_bars(clean_candles(spark, data_dir), threshold)


def bars_table(spark: SparkSession, data_dir: str, root: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """The bar table written once under ``root`` and read back, for jobs that read it repeatedly."""
    return sinks.write_table(bars_of(spark, data_dir, threshold), f"{root}/bars",
                             sort_by=["coin", "idx"])


def default_cut(candles: DataFrame):
    """A cut time three quarters of the way through the candle history."""
    lo, hi = candles.agg(F.min("open_time"), F.max("open_time")).first()
    return lo + (hi - lo) * 3 / 4


def default_now(spark: SparkSession, data_dir: str):
    """Latest landing time of any candle: the data's own notion of 'now'."""
    return read_table(spark, data_dir, "minute_candles").agg(F.max("ingested_at")).first()[0]


# ------------------------------------------------------------------ candles

def landed_candles(spark, data_dir, store=None) -> DataFrame:
    """Write the clean candle table: one row per coin and minute, first landing wins."""
    path = f"{_store(spark, 'landed_candles', store)}/candles"
    return sinks.write_table(clean_candles(spark, data_dir), path, sort_by=["coin", "open_time"])


def ingest_kline_pages(spark, data_dir, store=None) -> DataFrame:
    """Append parsed exchange responses to the candle table; quarantine bad pages and rows."""
    root = _store(spark, "ingest_kline_pages", store)
    table = f"{root}/candles"
    if not sinks.table_exists(spark, table):
        sinks.write_table(clean_candles(spark, data_dir), table, sort_by=["coin", "open_time"])
    stored = spark.read.parquet(table)
    pages = read_table(spark, data_dir, "kline_pages")
    fresh, rejects = K.new_candles(pages, stored)
    known = sinks.read_or_empty(spark, f"{root}/quarantine", rejects.schema).alias("k")
    same = (F.col("r.page_id") == F.col("k.page_id")) & F.col("r.row_no").eqNullSafe(F.col("k.row_no"))
    (rejects.alias("r").join(known, same, "left_anti")
     .write.mode("append").parquet(f"{root}/quarantine"))
    return sinks.append_new(fresh, table, ["coin", "open_time"], f"{root}/batch-{_count(spark, root)}")


def _list(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(p)) if fs.exists(p) else []


def candles_from_ticks(spark, data_dir) -> DataFrame:
    return S.candles_from_ticks(read_table(spark, data_dir, "trade_ticks"))


def time_slice(spark, data_dir, coins="*", start=None, end=None, strict=False) -> DataFrame:
    return S.time_slice(clean_candles(spark, data_dir), coins, start, end, strict)


def last_n_candles(spark, data_dir, n: int = 100) -> DataFrame:
    return B.last_n(clean_candles(spark, data_dir), n).select(*CANDLE_COLUMNS, "rank_desc")


def high_water_marks(spark, data_dir, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    candles = clean_candles(spark, data_dir)
    return S.high_water_marks(read_table(spark, data_dir, "symbols"), candles,
                              B.dollar_bars(candles, threshold))


def pending_ranges(spark, data_dir, now=None) -> DataFrame:
    now = now if now is not None else default_now(spark, data_dir)
    return S.pending_ranges(read_table(spark, data_dir, "symbols"),
                            clean_candles(spark, data_dir), now)


def backfill_pages(spark, data_dir, now=None) -> DataFrame:
    return S.backfill_pages(pending_ranges(spark, data_dir, now))


# ---------------------------------------------------------------------- bars

def dollar_bars(spark, data_dir, threshold=DEFAULT_THRESHOLD, store=None) -> DataFrame:
    """Write the bar table keyed by coin and idx."""
    path = f"{_store(spark, 'dollar_bars', store)}/bars"
    return sinks.write_table(bars_of(spark, data_dir, threshold), path, sort_by=["coin", "idx"])


def dollar_bars_disjoint(spark, data_dir, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return B.dollar_bars(clean_candles(spark, data_dir), threshold, share_boundary=False)


def bar_assignment(spark, data_dir, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return B.bar_assignment(clean_candles(spark, data_dir), threshold)


def latest_bars(spark, data_dir, n: int = 1440, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return B.latest_bars(clean_candles(spark, data_dir), n, threshold)


def extend_bars(spark, data_dir, cut=None, threshold=DEFAULT_THRESHOLD, store=None) -> DataFrame:
    """Store bars of candles before ``cut``, then append bars for the rest."""
    root = _store(spark, "extend_bars", store)
    candles = clean_candles(spark, data_dir)
    cut = cut if cut is not None else default_cut(candles)
    table = f"{root}/bars"
    if not sinks.table_exists(spark, table):
        before = candles.where(F.col("open_time") < F.lit(cut))
        sinks.write_table(B.dollar_bars(before, threshold), table, sort_by=["coin", "idx"])
    stored = spark.read.parquet(table).select(*BAR_COLUMNS)
    fresh = _extend_bars(stored, candles, threshold)
    return sinks.append_new(fresh, table, ["coin", "idx"], f"{root}/batch-{_count(spark, root)}")


def _count(spark, root):
    return len(_list(spark, root))


# ------------------------------------------------------------------ features

def _features_of(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS, root=None):
    root = root or run_dir(spark, "features")
    return FT.feature_table(bars_table(spark, data_dir, root, threshold), horizons)


def feature_table(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS,
                  store=None) -> DataFrame:
    """The whole background job: clean candles, write bars, write the feature table."""
    root = _store(spark, "feature_table", store)
    candles = sinks.write_table(clean_candles(spark, data_dir), f"{root}/candles",
                                sort_by=["coin", "open_time"])
    bars = sinks.write_table(B.dollar_bars(candles, threshold), f"{root}/bars",
                             sort_by=["coin", "idx"])
    return sinks.write_table(FT.feature_table(bars, horizons), f"{root}/features",
                             sort_by=["coin", "aggregation", "idx"], partition_by=None)


def _indicator(op):
    def job(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS, store=None) -> DataFrame:
        bars = bars_table(spark, data_dir, _store(spark, op.__name__, store), threshold)
        return op(bars, horizons)
    job.__doc__ = op.__doc__
    return job


block_stats = _indicator(FT.block_stats)
price_swings = _indicator(FT.price_swings)
moving_averages = _indicator(FT.moving_averages)
forward_return = _indicator(FT.forward_return)
ma_deviations = _indicator(FT.ma_deviations)
ma_oscillators = _indicator(FT.ma_oscillators)
rsi = _indicator(FT.rsi)
typical_prices = _indicator(FT.typical_prices)
bollinger_bands = _indicator(FT.bollinger_bands)
bollinger_features = _indicator(FT.bollinger_features)
cci = _indicator(FT.cci)
stochastic = _indicator(FT.stochastic)
aroon = _indicator(FT.aroon)
def latest_features(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS,
                    store=None) -> DataFrame:
    """Unlabelled feature row of each coin's newest bar per horizon."""
    bars = bars_table(spark, data_dir, _store(spark, "latest_features", store), threshold)
    return FT.latest_features(bars, horizons)


def _split_at_cut(spark, data_dir, cut, threshold, horizons, root):
    """All bars (written once) and the feature table of the bars closed before ``cut``.

    Bars depend only on earlier candles and the unfinished bar is never
    emitted, so the bars of the candles before ``cut`` are exactly the bars
    whose closing candle lies before it.
    """
    candles = clean_candles(spark, data_dir)
    cut = cut if cut is not None else default_cut(candles)
    bars_all = bars_table(spark, data_dir, root, threshold)
    bars_before = bars_all.where(F.col("end_time") < F.lit(cut))
    return bars_all, FT.feature_table(bars_before, horizons)


def feature_resume_points(spark, data_dir, cut=None, threshold=DEFAULT_THRESHOLD,
                          horizons=HORIZONS, store=None) -> DataFrame:
    root = _store(spark, "feature_resume_points", store)
    bars_all, stored = _split_at_cut(spark, data_dir, cut, threshold, horizons, root)
    return FT.feature_resume_points(bars_all, stored, horizons)


def extend_features(spark, data_dir, cut=None, threshold=DEFAULT_THRESHOLD,
                    horizons=HORIZONS, store=None) -> DataFrame:
    """Store features of bars before ``cut``; append rows for bars completed since."""
    root = _store(spark, "extend_features", store)
    table = f"{root}/features"
    bars, stored_plan = _split_at_cut(spark, data_dir, cut, threshold, horizons,
                                      f"{root}/run-{_count(spark, root)}")
    if not sinks.table_exists(spark, table):
        sinks.write_table(stored_plan, table, sort_by=["coin", "aggregation", "idx"])
    stored = spark.read.parquet(table).select(*FEATURE_COLUMNS)
    fresh = FT.extend_features(bars, stored, horizons)
    return sinks.append_new(fresh, table, ["coin", "aggregation", "idx"],
                            f"{root}/batch-{_count(spark, root)}")


def label_matrix(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS) -> DataFrame:
    return FT.label_matrix(_features_of(spark, data_dir, threshold, horizons), horizons)


def training_set(spark, data_dir, horizon: int = 5, coins="*", start=None, end=None,
                 threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return FT.training_set(_features_of(spark, data_dir, threshold, (horizon,)),
                           horizon, coins, start, end)


def history_export(spark, data_dir, coin="*", start=None, end=None,
                   threshold=DEFAULT_THRESHOLD, store=None) -> DataFrame:
    """Realised labels of chosen coins and period as JSON records, also written as JSON lines.

    ``start`` and ``end`` are epoch seconds (UTC), inclusive.
    """
    labels = FT.label_matrix(_features_of(spark, data_dir, threshold), HORIZONS)
    lo = epoch_s_to_ts(F.lit(start)) if start is not None else None
    hi = epoch_s_to_ts(F.lit(end)) if end is not None else None
    rows = S.time_slice(labels, coin, lo, hi, order=False)
    body = F.struct(iso_utc(F.col("open_time")).alias("open_time"), "coin",
                    F.col("close_value").cast("double").alias("close_value"),
                    *[f"pred_{a}" for a in HORIZONS])
    out = rows.select("coin", "idx", "open_time",
                      F.to_json(body, {"ignoreNullFields": "false"}).alias("record"))
    path = f"{_store(spark, 'history_export', store)}/records"
    out.orderBy("open_time", "coin", "idx").select("record").write.mode("overwrite").text(path)
    return out.select("coin", "idx", "record")


def training_snapshot(spark, data_dir, horizon: int = 5, coins="*", store=None,
                      threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Training set of one horizon and coin set, cached as a CSV snapshot."""
    from marketflow.operators.models import training_set_schema
    key = "all" if coins in (None, "*") else "-".join(sorted([coins] if isinstance(coins, str) else coins))
    path = f"{_store(spark, 'training_snapshot', store)}/training_{horizon}_{key}.csv"
    return sinks.csv_snapshot(
        lambda: training_set(spark, data_dir, horizon, coins, threshold=threshold),
        path, training_set_schema(), spark)


def market_refresh(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS, store=None) -> DataFrame:
    """One refresh cycle over the landed pages: rows each coin gained, its newest candle and its last bar.

    A new ``store`` is first set up from the landed candles.
    """
    tables = CycleStore(spark, _store(spark, "market_refresh", store))
    if tables.cycle == 0:
        R.set_up(tables, clean_candles(spark, data_dir), threshold, horizons)
    return R.refresh(tables, read_table(spark, data_dir, "kline_pages"), threshold, horizons).select(
        "coin", "new_candles", "new_bars", *[f"new_features_{a}" for a in horizons], "last_open_time", "last_idx")


def repair_history(spark, data_dir, cut="2025-02-03T01:00:00Z", threshold=DEFAULT_THRESHOLD, horizons=HORIZONS, store=None) -> DataFrame:
    """Feature rows that change once candles which landed after ``cut`` are taken in.

    A new ``store`` is first set up from what had landed by then; with nothing late to store, no row is returned.
    """
    tables = CycleStore(spark, _store(spark, "repair_history", store))
    history = read_table(spark, data_dir, "candle_history")
    if tables.cycle == 0:
        RP.set_up(tables, first_landed(history.where(F.col("ingested_at") <= F.lit(cut).cast("timestamp"))), threshold, horizons)
    return RP.repair(tables, first_landed(history), threshold, horizons)
