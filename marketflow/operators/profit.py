"""Realised and open profit of paper-trading accounts, per coin.

A lot is bought in one or more fills and closed whole by a sell; later buys open it afresh.  Counting the sells before
each fill of a lot therefore numbers its rounds, and a round's profit is one aggregate over its fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.ledger import fill_flow, valid_marks


def lot_rounds(fills: DataFrame, fee: float = 0.001) -> DataFrame:
    """One row per round of a lot: its cost, quantity and fees, and its proceeds (null while it is open)."""
    lot = ["account", "coin", "lot_price"]
    place = F.struct("ts", "seq")
    earlier = Window.partitionBy(*lot).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    buy = F.col("side") == "BUY"
    return (fills.withColumn("flow", fill_flow(fee))
            .withColumn("round", F.coalesce(F.sum((~buy).cast("long")).over(earlier), F.lit(0)))
            .groupBy(*lot, "round").agg(
                F.sum(F.when(buy, -F.col("flow")).otherwise(0.0)).alias("cost"),
                F.sum(F.when(buy, F.col("qty")).otherwise(0.0)).alias("qty"),
                F.sum(F.when(~buy, F.col("flow"))).alias("proceeds"),
                F.sum(F.col("price").cast("double") * F.col("qty") * fee).alias("fees"),
                F.max(place).alias("last_fill"), F.max_by("price", place).alias("last_price")))


def profit_statement(fills: DataFrame, marks: DataFrame, at, fee: float = 0.001) -> DataFrame:
    """Profit per account and coin at time ``at``, fees included; with the starting cash it adds up to ``net_worth``.

    ``fills`` must be accepted fills (see ``clean_fills``).  A sell without an open lot has no cost.  Open lots are valued
    as in ``net_worth``: at the latest valid mark, else at the account's own latest price of the coin.
    """
    is_open, profit = F.col("proceeds").isNull(), F.col("proceeds") - F.col("cost")
    totals = lot_rounds(fills.where(F.col("ts") <= F.lit(at)), fee).groupBy("account", "coin").agg(
        F.count("proceeds").alias("sells"), F.count(F.when(profit > 0, 1)).alias("won"),
        F.coalesce(F.sum(profit), F.lit(0.0)).alias("realised"),
        F.sum(F.when(is_open, F.col("cost")).otherwise(0.0)).alias("open_cost"),
        F.sum(F.when(is_open, F.col("qty")).otherwise(0.0)).alias("open_qty"),
        F.sum("fees").alias("fees"), F.max_by("last_price", "last_fill").alias("own_price"))
    mark = valid_marks(marks).where(F.col("ts") <= F.lit(at)).groupBy("coin").agg(F.max_by("price", "ts").alias("mark"))
    value = F.col("open_qty") * F.coalesce("mark", "own_price").cast("double")
    return totals.join(mark, "coin", "left").withColumn("open_value", value).select(
        "account", "coin", "sells", "won", "realised", "open_cost", "open_value",
        (F.col("open_value") - F.col("open_cost")).alias("unrealised"), "fees")
