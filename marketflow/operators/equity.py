"""Net worth of every account over time, hour by hour.

Lots become changes in the quantity an account holds of a coin, so an hour's position is a running sum
and lots that are closed cost nothing afterwards.  Fills and marks are first reduced to one row per
hour; every later window has at most one row per hour in a partition, however busy the account or coin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.ledger import fill_flow, valid_marks


def hour_after(ts: str) -> Column:
    """Number of the first full hour at or after ``ts``."""
    return F.expr(f"(unix_micros({ts}) + 3599999999) div 3600000000")


def each_hour(df: DataFrame, keys: list[str], last: int) -> DataFrame:
    """Repeat every row for its ``hour`` and those up to the next row of the same ``keys`` or ``last``."""
    following = F.lead("hour", 1, last + 1).over(Window.partitionBy(*keys).orderBy("hour"))
    return (df.where(F.col("hour") <= last).withColumn("until", following - 1)
            .withColumn("hour", F.explode(F.sequence("hour", "until"))).drop("until"))


def held_quantities(fills: DataFrame, last: int) -> DataFrame:
    """What each account holds of each coin at every hour, and its latest own price of the coin.

    A sell takes out all that its lot has bought since the sell before.
    """
    lot = ["account", "coin", "lot_price"]
    bought = F.when(F.col("side") == "BUY", F.col("qty")).otherwise(0.0)
    buys = (F.col("side") == "BUY").cast("long")
    earlier = Window.partitionBy(*lot).orderBy("ts", "seq", "side").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy(*lot, "sells")
    moved = (fills.withColumn("sells", F.coalesce(F.sum(1 - buys).over(earlier), F.lit(0)))
             .withColumn("qty_change", F.when(buys == 1, bought).otherwise(-F.sum(bought).over(since)))
             .withColumn("buy_change", F.when(buys == 1, 1).otherwise(-F.sum(buys).over(since))))
    hourly = moved.groupBy("account", "coin", hour_after("ts").alias("hour")).agg(
        F.sum("qty_change").alias("qty_change"), F.sum("buy_change").alias("buy_change"),
        F.max_by("price", F.struct("ts", "seq")).alias("own_price"))
    so_far = Window.partitionBy("account", "coin").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    held = hourly.select("account", "coin", "hour", "own_price", F.sum("qty_change").over(so_far).alias("qty"),
                         F.sum("buy_change").over(so_far).alias("open_buys"))
    return each_hour(held, ["account", "coin"], last).where("open_buys > 0")


def equity_curve(fills: DataFrame, marks: DataFrame, until, initial_balance: float = 1000.0, fee: float = 0.001) -> DataFrame:
    """Cash, position value, net worth and drawdown of every account at each full hour.

    Hours run from an account's first fill to the first full hour at or after ``until``.  ``fills`` must be accepted fills (see ``clean_fills``).
    Positions are valued as in ``net_worth``: at the latest valid mark, else at the account's own latest price.
    """
    last = fills.sparkSession.createDataFrame([(until,)], "ts timestamp").select(hour_after("ts")).first()[0]
    marked = each_hour(valid_marks(marks).groupBy("coin", hour_after("ts").alias("hour"))
                       .agg(F.max_by("price", "ts").alias("mark")), ["coin"], last)
    value = F.col("qty") * F.coalesce("mark", "own_price").cast("double")
    positions = (held_quantities(fills, last).join(marked, ["coin", "hour"], "left")
                 .groupBy("account", "hour").agg(F.sum(value).alias("position_value")))
    so_far = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    booked = (fills.groupBy("account", hour_after("ts").alias("hour")).agg(F.sum(fill_flow(fee)).alias("flow"))
              .select("account", "hour", (F.lit(float(initial_balance)) + F.sum("flow").over(so_far)).alias("cash")))
    worth = (each_hour(booked, ["account"], last).join(positions, ["account", "hour"], "left")
             .withColumn("position_value", F.coalesce("position_value", F.lit(0.0)))
             .withColumn("net_worth", F.col("cash") + F.col("position_value"))
             .withColumn("peak", F.greatest(F.lit(float(initial_balance)), F.max("net_worth").over(so_far))))
    return worth.select("account", F.timestamp_seconds(F.col("hour") * 3600).alias("at"), "cash", "position_value",
                        "net_worth", "peak", ((F.col("peak") - F.col("net_worth")) / F.col("peak")).alias("drawdown"))
