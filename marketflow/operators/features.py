"""Feature-table operators: indicator tables per horizon, labels and their matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators import indicators as ind
from marketflow.schemas import FEATURE_COLUMNS, FEATURE_NAMES, HORIZONS, MODEL_INPUTS

KEYS = ["coin", "aggregation", "idx"]


def block_stats(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.block_stats_cols, horizons, chunk_size, exact=True)


def price_swings(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.price_swing_cols, horizons, chunk_size)


def moving_averages(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    names = [f"ma_{n}_{s}" for n in ("close", "volume", "trades", "tbav") for s in ind.MA_SIZES]
    return ind.per_horizon(bars, ind.moving_average_cols, horizons, chunk_size).select(*KEYS, *names)


def ma_deviations(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.ma_deviation_cols, horizons, chunk_size)


def ma_oscillators(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.ma_oscillator_cols, horizons, chunk_size)


def rsi(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, lambda a: [ind.rsi_col(a)], horizons, chunk_size)


def typical_prices(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.typical_price_cols, horizons, chunk_size, typical=True)


def bollinger_bands(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.bollinger_band_cols, horizons, chunk_size)


def bollinger_features(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.bollinger_feature_cols, horizons, chunk_size)


def cci(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, lambda a: [ind.cci_col(a)], horizons, chunk_size)


def stochastic(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, lambda a: [ind.stochastic_col(a)], horizons, chunk_size)


def aroon(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.aroon_cols, horizons, chunk_size)


def forward_return(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    return ind.per_horizon(bars, ind.forward_return_cols, horizons, chunk_size)


def feature_table(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    """Bar ``i``'s time and close, the 22 indicators and the forward-return label.

    One row per (coin, aggregation = a, idx = i) with ``100a <= i <= N-a-1``.
    """
    return ind.per_horizon(bars, ind.feature_cols, horizons, chunk_size).select(*FEATURE_COLUMNS)


def latest_features(bars: DataFrame, horizons=HORIZONS, chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    """Unlabelled feature row of each coin's newest bar per horizon.

    Only the newest ``100*max(a) + 1`` bars of each coin are read: a window
    cannot push an ``idx`` filter below itself, so the lookback is cut first.
    """
    last = bars.groupBy("coin").agg(F.max("idx").alias("last_idx"))
    span = ind.lookback_bars(max(horizons))
    recent = (bars.join(last, "coin")
              .where(F.col("idx") >= F.col("last_idx") - F.lit(span)))
    rows = ind.per_horizon(recent.drop("last_idx"), lambda a: ind.feature_cols(a, labelled=False),
                           horizons, chunk_size, labelled=False)
    newest = rows.join(last, "coin").where(F.col("idx") == F.col("last_idx")).drop("last_idx")
    return newest.select(*[c for c in FEATURE_COLUMNS if c != "prediction"])


def label_matrix(features: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Realised labels of every horizon side by side, aligned on (coin, idx).

    Rows are those of the smallest horizon; other horizons may be null.
    """
    base = min(horizons)
    wide = (features.select("coin", "idx", "aggregation", "open_time", "close_value", "prediction")
            .groupBy("coin", "idx")
            .pivot("aggregation", list(horizons))
            .agg(F.first("prediction").alias("p"),
                 F.first("open_time").alias("t"),
                 F.first("close_value").alias("c")))
    return (wide.where(F.col(f"{base}_t").isNotNull())
            .select("coin", "idx",
                    F.col(f"{base}_t").alias("open_time"),
                    F.col(f"{base}_c").alias("close_value"),
                    *[F.col(f"{a}_p").alias(f"pred_{a}") for a in horizons]))


def training_set(features: DataFrame, horizon: int, coins="*", start=None, end=None) -> DataFrame:
    """Rows of one horizon, coins pooled: time, the 23 model inputs and the label."""
    from marketflow.operators.series import time_slice
    rows = features.where(F.col("aggregation") == F.lit(int(horizon)))
    rows = time_slice(rows, coins, start, end, time_col="open_time", order=False)
    return rows.select("open_time", *MODEL_INPUTS, "prediction").orderBy("open_time")


def feature_resume_points(bars: DataFrame, stored_features: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per coin and horizon: last featured idx, first bar to re-read, last bar idx."""
    spark = bars.sparkSession
    hs = spark.createDataFrame([(int(a),) for a in horizons], "aggregation int")
    coins = bars.groupBy("coin").agg(F.max("idx").alias("last_bar_idx"))
    done = stored_features.groupBy("coin", "aggregation").agg(F.max("idx").alias("last_idx"))
    span = F.lit(ind.MA_SIZES[-1]) * F.col("aggregation")
    return (coins.crossJoin(F.broadcast(hs))
            .join(done, ["coin", "aggregation"], "left")
            .select("coin", "aggregation", "last_idx",
                    F.coalesce(F.greatest(F.lit(0).cast("long"), F.col("last_idx") + 1 - span),
                               F.lit(0).cast("long")).cast("long").alias("start_idx"),
                    "last_bar_idx"))


def extend_features(bars: DataFrame, stored_features: DataFrame, horizons=HORIZONS,
                    chunk_size=ind.DEFAULT_CHUNK_BARS) -> DataFrame:
    """Feature rows for bars beyond each coin's last stored row, re-reading only the lookback."""
    parts = []
    points = feature_resume_points(bars, stored_features, horizons)
    for a in horizons:
        pa = points.where(F.col("aggregation") == a).select("coin", "last_idx", "start_idx")
        reread = bars.join(pa, "coin").where(F.col("idx") >= F.col("start_idx"))
        rows = feature_table(reread.drop("last_idx", "start_idx"), (a,), chunk_size)
        rows = rows.join(pa.select("coin", "last_idx"), "coin") \
                   .where(F.col("last_idx").isNull() | (F.col("idx") > F.col("last_idx"))) \
                   .drop("last_idx")
        parts.append(rows.select(*FEATURE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["FEATURE_NAMES", "Window"]
