"""Incremental maintenance: extend stored bars with new candles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.bars import dollar_bars
from marketflow.schemas import BAR_COLUMNS, DEC_SQL, DEFAULT_THRESHOLD


def extend_bars(stored_bars: DataFrame, candles: DataFrame,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Bars for candles after each coin's last stored bar, continuing ``idx``.

    A coin resumes at its last stored ``end_time``: that closing candle opens
    the next bar but its notional is excluded from the running total, exactly
    as in a full rebuild.  A coin without stored bars starts from its first
    candle.  Only candles from the resume point on are read, so the work grows
    with the new data, not with the history.
    """
    last = stored_bars.groupBy("coin").agg(
        F.max_by(F.struct("idx", "end_time"), "idx").alias("b"))
    last = last.select("coin", F.col("b.idx").alias("last_idx"), F.col("b.end_time").alias("resume_at"))
    todo = candles.join(last, "coin", "left").where(
        F.col("resume_at").isNull() | (F.col("open_time") >= F.col("resume_at")))
    # The resume candle already closed the previous bar: it adds nothing to the new total.
    todo = todo.withColumn(
        "quote_asset_volume",
        F.when(F.col("open_time") == F.col("resume_at"), F.lit(0).cast(DEC_SQL))
        .otherwise(F.col("quote_asset_volume")))
    bases = todo.select("coin", "last_idx").distinct()
    fresh = dollar_bars(todo.drop("last_idx", "resume_at"), threshold)
    return (fresh.join(bases, "coin")
            .withColumn("idx", F.col("idx") + F.coalesce(F.col("last_idx") + 1, F.lit(0)))
            .select(*BAR_COLUMNS))
