"""Typed scans of the landed market tables and the clean candle store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.schemas import CANDLE_COLUMNS

TABLES = (
    "symbols", "minute_candles", "kline_pages", "trade_ticks", "wallet_fills",
    "price_marks", "score_requests", "rule_configs",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one landed table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def first_stored(table: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``, the one stored first (lowest ``row_id``), without that number."""
    values = [c for c in table.columns if c not in (*keys, "row_id")]
    return table.groupBy(*keys).agg(F.min_by(F.struct(*values), "row_id").alias("v")).select(*keys, "v.*")


def landed_candles(minute_candles: DataFrame) -> DataFrame:
    """One row per (coin, open_time) from everything landed; the first landing wins.

    A key may land several times (re-fetches, corrections).  The row with the
    earliest ``ingested_at`` is kept whatever its values.  Rows equal in key and
    ``ingested_at`` should be copies; if they are not, the smallest values win,
    so the choice never depends on partitioning.  ``min`` over a struct is a
    partial aggregate, so each task keeps only its own earliest landing per key
    before the shuffle.
    """
    values = [c for c in CANDLE_COLUMNS if c not in ("coin", "open_time")]
    first = F.min(F.struct(F.col("ingested_at"), *values)).alias("v")
    return (minute_candles
            .groupBy("coin", "open_time")
            .agg(first)
            .select("coin", "open_time", *[F.col(f"v.{c}").alias(c) for c in values]))


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean candle table derived from ``minute_candles``."""
    return landed_candles(read_table(spark, data_dir, "minute_candles"))
