"""Streaming jobs over the landed tables, run until the available input is processed.

Each job reads its table from ``data_dir`` as a file stream, processes
everything available (in micro-batches of about ``batch_bytes``, if given),
closes what the end of input completes, and returns the table it maintained.  Pass
``store`` to keep state between runs: a second run resumes from the
checkpoint and adds nothing for input it has already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.schemas import BAR_SCHEMA, CANDLE_SCHEMA, DEFAULT_THRESHOLD, FEATURE_SCHEMA, HORIZONS
from marketflow.session import run_dir
from marketflow.sources.tables import candles as clean_candles
from marketflow.streaming import pipeline as P


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """A landed table read as a file stream, whether it is a file, several files or a folder of parts.

    Spark takes files by modification time, in any order where times are equal.  Without ``batch_bytes`` all
    waiting files share a micro-batch, so their order doesn't matter and its fixed cost is paid once.
    """
    path = f"{data_dir.rstrip('/')}/{name}*.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    return (stream.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else stream).parquet(path)


def stream_candles(spark, data_dir, store=None, source_dir=None) -> DataFrame:
    """Candles appended by the page stream, one per key not already stored."""
    root = store or run_dir(spark, "stream_candles")
    pages = table_stream(spark, source_dir or data_dir, "kline_pages")
    stored = clean_candles(spark, data_dir)
    q = P.pages_to_candles(pages, stored, f"{root}/added", f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return P.read_table(spark, f"{root}/added", CANDLE_SCHEMA)


def stream_tick_candles(spark, data_dir, lateness: str = P.DEFAULT_TICK_LATENESS, store=None,
                        source_dir=None, close: bool = True, batch_bytes: int | None = None) -> DataFrame:
    """One-minute candles from the trade stream, each emitted once the watermark passes it."""
    root = store or run_dir(spark, "stream_tick_candles")
    ticks = table_stream(spark, source_dir or data_dir, "trade_ticks", batch_bytes)
    q = P.tick_candles(ticks, root, f"{root}/checkpoint", lateness)
    q.awaitTermination()
    if close:
        P.close_tick_candles(spark, ticks.schema, root)
    return P.read_table(spark, f"{root}/candles", CANDLE_SCHEMA)


def stream_bars(spark, data_dir, threshold=DEFAULT_THRESHOLD, store=None, source_dir=None,
                close: bool = True, batch_bytes: int | None = None) -> DataFrame:
    """Dollar bars from the candle stream; bars are final once their candles are past lateness."""
    root = store or run_dir(spark, "stream_bars")
    candles = table_stream(spark, source_dir or data_dir, "minute_candles", batch_bytes)
    q = P.candles_to_bars(candles, root, f"{root}/checkpoint", threshold)
    q.awaitTermination()
    if close:
        P.close_bars(spark, root, threshold)
    return P.read_table(spark, f"{root}/bars", BAR_SCHEMA)


def stream_features(spark, data_dir, threshold=DEFAULT_THRESHOLD, horizons=HORIZONS, store=None,
                    source_dir=None, close: bool = True, batch_bytes: int | None = None) -> DataFrame:
    """Feature rows appended as the streamed bars complete their label horizons."""
    root = store or run_dir(spark, "stream_features")
    candles = table_stream(spark, source_dir or data_dir, "minute_candles", batch_bytes)
    q = P.candles_to_bars(candles, root, f"{root}/checkpoint", threshold, horizons=horizons)
    q.awaitTermination()
    if close:
        P.close_bars(spark, root, threshold, horizons)
    return P.read_table(spark, f"{root}/features", FEATURE_SCHEMA)
