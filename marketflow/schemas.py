"""Column lists and types shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(24, 8)
DEC_SQL = "decimal(24,8)"

HORIZONS = (5, 10, 100)
DEFAULT_THRESHOLD = 100000
# Earliest history the exchange offers, and the open upper bound of queries.
HISTORY_START = "2017-08-17 04:00:00"
FAR_FUTURE = "2099-01-01 00:00:00"

CANDLE_COLUMNS = [
    "coin", "open_time", "open_value", "high", "low", "close_value", "volume",
    "quote_asset_volume", "trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
]

CANDLE_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("open_value", DEC),
    T.StructField("high", DEC),
    T.StructField("low", DEC),
    T.StructField("close_value", DEC),
    T.StructField("volume", DEC),
    T.StructField("quote_asset_volume", DEC),
    T.StructField("trades", T.LongType()),
    T.StructField("taker_buy_base_asset_volume", DEC),
    T.StructField("taker_buy_quote_asset_volume", DEC),
])

BAR_COLUMNS = [
    "coin", "idx", "open_time", "end_time", "open_value", "close_value", "high",
    "low", "volume", "trades", "taker_buy_asset_volume",
]

BAR_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("open_value", DEC),
    T.StructField("close_value", DEC),
    T.StructField("high", DEC),
    T.StructField("low", DEC),
    T.StructField("volume", DEC),
    T.StructField("trades", T.LongType()),
    T.StructField("taker_buy_asset_volume", DEC),
])

# The 22 indicator columns, in the order models read them.
FEATURE_NAMES = [
    "high_low_swing", "price_swing",
    "close_mdev_20", "close_mdev_100", "close_oscillator",
    "volume_mdev_20", "volume_mdev_100", "volume_oscillator",
    "trades_mdev_20", "trades_mdev_100", "trades_oscillator",
    "tbav_mdev_20", "tbav_mdev_100", "tbav_oscillator",
    "rsi", "cci", "bb_band_range", "bb_up_mdev", "bb_lo_mdev",
    "stoch", "aroon_up", "aroon_down",
]

# Model inputs: the bar's close followed by the 22 indicators.
MODEL_INPUTS = ["close_value"] + FEATURE_NAMES
LABEL = "prediction"

FEATURE_KEYS = ["coin", "aggregation", "idx"]
FEATURE_COLUMNS = FEATURE_KEYS + ["open_time", "close_value"] + FEATURE_NAMES + [LABEL]

CONFIG_PARAMS = ["buy_thr", "sell_thr", "min_profit", "max_loss", "position_sizing"]

FEATURE_SCHEMA = T.StructType(
    [T.StructField("coin", T.StringType()), T.StructField("aggregation", T.IntegerType()),
     T.StructField("idx", T.LongType()), T.StructField("open_time", T.TimestampType()),
     T.StructField("close_value", DEC)]
    + [T.StructField(n, T.DoubleType()) for n in FEATURE_NAMES]
    + [T.StructField(LABEL, T.DoubleType())])
