"""Trading rules chosen on one day and tested on the next.

Each coin's bars of a day are sent out once and judged there for all rule configurations.  What comes back is
the cash that each configuration moved at each time, which is added up over coins before any running sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.scalar import utc_day
from marketflow.operators import exit_index
from marketflow.schemas import CONFIG_PARAMS

cloudpickle.register_pickle_by_value(exit_index)

CONFIG_BLOCK = 1_000   # configurations judged together; more are dealt over several groups
FLOWS = "day date, config_id long, open_time timestamp, flow double, open_value double"


def daily_flows(predictions: DataFrame, configs: DataFrame, pred_col: str, initial_balance: float, fee: float) -> DataFrame:
    """Cash moved by every configuration at every time of a day, and the value of its open lots at the day's end.

    Lots neither enter nor leave a day.  Each coin adds one row per configuration without lots too, at its last bar.
    """
    spark = predictions.sparkSession
    table = configs.select("config_id", *CONFIG_PARAMS).orderBy("config_id").toPandas()
    rules = spark.sparkContext.broadcast(table)
    blocks = max(-(-len(table) // CONFIG_BLOCK), 1)
    size = CONFIG_BLOCK

    def judge(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("idx", kind="stable")
        price, pred = bars["price"].to_numpy(np.float64), bars["pred"].to_numpy(np.float64)
        index = exit_index.ExitIndex(price)
        block = int(bars["block"].iloc[0])
        parts = []
        for rule in rules.value.iloc[block * size:(block + 1) * size].itertuples(index=False):
            buys = pred >= rule.buy_thr
            entries = np.flatnonzero(buys & (price != 0)) if rule.position_sizing >= 0 else np.zeros(0, np.int64)
            exits = index.first_exits(entries, ~buys & (pred < rule.sell_thr), rule.min_profit, rule.max_loss)
            stake = rule.position_sizing * initial_balance
            qty, sold = stake / price[entries], exits >= 0
            flow = np.zeros(len(price))
            np.subtract.at(flow, entries, stake * (1 + fee))
            np.add.at(flow, exits[sold], qty[sold] * price[exits[sold]] * (1 - fee))
            moved = np.union1d(np.union1d(entries, exits[sold]), [len(price) - 1]).astype(np.int64)
            value = np.zeros(len(moved))
            value[-1] = qty[~sold].sum() * price[-1]
            parts.append(pd.DataFrame({"config_id": rule.config_id, "open_time": bars["open_time"].to_numpy()[moved],
                                       "flow": flow[moved], "open_value": value}))
        out = pd.concat(parts)
        out.insert(0, "day", bars["day"].iloc[0])
        return out

    bars = predictions.where(F.col(pred_col).isNotNull()).select(
        "coin", "idx", "open_time", utc_day(F.col("open_time")).alias("day"), F.col("close_value").cast("double").alias("price"),
        F.col(pred_col).alias("pred"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    if not len(table):
        return spark.createDataFrame([], FLOWS)
    return bars.groupBy("coin", "day", "block").applyInPandas(judge, FLOWS)


def daily_results(flows: DataFrame, initial_balance: float) -> DataFrame:
    """Net worth of every configuration at the end of each day, and whether its cash stayed above zero all day."""
    at_once = flows.groupBy("day", "config_id", "open_time").agg(F.sum("flow").alias("flow"), F.sum("open_value").alias("open_value"))
    so_far = Window.partitionBy("day", "config_id").orderBy("open_time").rowsBetween(Window.unboundedPreceding, 0)
    cash = at_once.withColumn("cash", F.lit(float(initial_balance)) + F.sum("flow").over(so_far))
    return cash.groupBy("day", "config_id").agg(
        (F.lit(float(initial_balance)) + F.sum("flow") + F.sum("open_value")).alias("net_worth"),
        (F.min("cash") > 0).alias("qualifies"))


def walk_forward(predictions: DataFrame, configs: DataFrame, pred_col: str = "pred_5", initial_balance: float = 1000.0,
                 fee: float = 0.001) -> DataFrame:
    """For each day, the rule that was best on the latest earlier day, and how it did on this one.

    Only configurations whose cash stayed above zero can be chosen; ties go to the lowest ``config_id``.  One row per day with an earlier
    day in ``predictions``, which hold one row per bar.
    """
    from marketflow.session import run_dir
    from marketflow.sources.sinks import write_table
    results = write_table(daily_results(daily_flows(predictions, configs, pred_col, initial_balance, fee), initial_balance),
                          run_dir(predictions.sparkSession, "daily_results"))
    best = results.groupBy("day").agg(
        F.max(F.when(F.col("qualifies"), F.struct("net_worth", (-F.col("config_id")).alias("minus_id")))).alias("best"))
    # One row per day.
    days = best.withColumn("before", F.lag(F.struct("day", "best")).over(Window.orderBy("day"))).where("before is not null")
    chosen = days.select("day", F.col("before.day").alias("chosen_on"), (-F.col("before.best.minus_id")).alias("config_id"),
                         F.col("before.best.net_worth").alias("chosen_net_worth"), F.col("best.net_worth").alias("best_net_worth"))
    return (chosen.join(results.select("day", "config_id", "net_worth"), ["day", "config_id"], "left")
            .select("day", "chosen_on", "config_id", "chosen_net_worth", "net_worth", "best_net_worth"))
