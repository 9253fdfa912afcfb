"""Trading-rule evaluation as tables: signals, lot exits, fills and parameter sweeps.

Rules (per configuration): BUY when the forward-return column is at least
``buy_thr``; otherwise SELL when it is below ``sell_thr``; otherwise HOLD.
Each BUY opens a lot at that bar's close.  The lot exits at the first bar at
or after its entry where ``r = price / entry - 1`` gives a stop (a SELL signal
with ``r < max_loss``, tested first) or a take-profit (``r > min_profit``, any
signal).  Stakes are fixed, ``position_sizing * initial_balance`` per lot, so
configurations and coins evaluate independently and in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.operators.scans import running_sum, time_bucket
from marketflow.schemas import CONFIG_PARAMS
from marketflow.session import cpu_partitions, run_dir
from marketflow.sources.sinks import write_table

# Above this many configurations the signal cross product is planned as a
# shuffle instead of a broadcast nested-loop join.
MAX_BROADCAST_CONFIGS = 100_000
CONFIG_GROUPS = 8
BUY, SELL, HOLD = "BUY", "SELL", "HOLD"


def _configs_side(configs: DataFrame) -> DataFrame:
    """Broadcast the configuration table only when its row count is known to be small."""
    n = configs.count()
    return F.broadcast(configs) if n <= MAX_BROADCAST_CONFIGS else configs


def _every_config(rows: DataFrame, configs: DataFrame) -> DataFrame:
    """Each row with each configuration, one coin's rows for one ``config_group`` in one partition.

    Rows are copied once per group and meet the group's configurations there, so later work per configuration and
    coin needs no shuffle of the far larger product.
    """
    n = configs.count()
    if n > MAX_BROADCAST_CONFIGS:
        return rows.crossJoin(configs)
    groups = max(1, min(n, CONFIG_GROUPS))
    copies = (rows.withColumn("config_group", F.explode(F.array(*[F.lit(g) for g in range(groups)])))
              .repartition(cpu_partitions(rows.sparkSession), "coin", "config_group"))
    grouped = configs.withColumn("config_group", F.pmod(F.hash("config_id"), F.lit(groups)))
    return copies.join(F.broadcast(grouped), "config_group")


def trade_signals(labels: DataFrame, configs: DataFrame, pred_col: str = "pred_5") -> DataFrame:
    """BUY/SELL/HOLD for every bar with a non-null ``pred_col`` and every configuration."""
    rows = labels.where(F.col(pred_col).isNotNull()).select(
        "coin", "idx", "open_time", F.col("close_value").alias("price"),
        F.col(pred_col).alias("pred"))
    both = _every_config(rows, configs.select("config_id", *CONFIG_PARAMS))
    signal = (F.when(F.col("pred") >= F.col("buy_thr"), F.lit(BUY))
              .when(F.col("pred") < F.col("sell_thr"), F.lit(SELL))
              .otherwise(F.lit(HOLD)))
    return both.withColumn("signal", signal)


def _exit_schema(price: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("config_id", T.LongType()),
        T.StructField("coin", T.StringType()),
        T.StructField("entry_idx", T.LongType()),
        T.StructField("entry_time", T.TimestampType()),
        T.StructField("entry_price", price),
        T.StructField("exit_idx", T.LongType()),
        T.StructField("exit_time", T.TimestampType()),
        T.StructField("exit_price", price),
        T.StructField("exit_type", T.StringType()),
    ])


def _exit_search():
    """The per-series exit search, built as a closure so it ships to workers by value."""
    buy, sell = BUY, SELL

    def first_exits(bars: pa.Table) -> pa.Table:
        """First exit at or after each BUY of one (configuration, coin) series.

        Sparse tables of range max price and range min SELL price let every entry
        skip ahead by powers of two while no bar in the skipped range triggers;
        ``p -> p / entry - 1`` is monotone, so a range triggers exactly when its
        extreme price does.
        """
        bars = bars.take(pa.array(np.argsort(bars["idx"].to_numpy(), kind="stable")))
        price = bars["price"].to_numpy()
        n = len(price)
        min_profit = bars["min_profit"][0].as_py()
        max_loss = bars["max_loss"][0].as_py()
        is_sell = pc.equal(bars["signal"], sell).to_numpy()
        sell_price = np.where(is_sell, price, np.inf)
        highs, lows = [price], [sell_price]
        step = 1
        while step * 2 <= n:
            h, lo = highs[-1], lows[-1]
            highs.append(np.maximum(h[:-step], h[step:]))
            lows.append(np.minimum(lo[:-step], lo[step:]))
            step *= 2

        entries = np.flatnonzero(pc.equal(bars["signal"], buy).to_numpy())
        entry_price = price[entries]
        valid = entry_price != 0
        cur = entries.copy()
        with np.errstate(divide="ignore", invalid="ignore"):
            for k in range(len(highs) - 1, -1, -1):
                span = 1 << k
                can = valid & (cur + span <= n)
                pos = np.where(can, cur, 0)
                hi = highs[k][np.minimum(pos, len(highs[k]) - 1)]
                lo = lows[k][np.minimum(pos, len(lows[k]) - 1)]
                trig = (hi / entry_price - 1 > min_profit) | (lo / entry_price - 1 < max_loss)
                cur = np.where(can & ~trig, cur + span, cur)
            found = valid & (cur < n)
            at = np.where(found, cur, 0)
            r = price[at] / entry_price - 1
        stop = found & is_sell[at] & (r < max_loss)
        exit_type = np.where(stop, "stop", np.where(found, "profit", None))
        entry, leave = bars.take(pa.array(entries)), bars.take(pa.array(at, mask=~found))
        return pa.table({
            "config_id": entry["config_id"], "coin": entry["coin"],
            "entry_idx": entry["idx"], "entry_time": entry["open_time"], "entry_price": entry["close_value"],
            "exit_idx": leave["idx"], "exit_time": leave["open_time"], "exit_price": leave["close_value"],
            "exit_type": pa.array(exit_type, pa.string()),
        })

    return first_exits


def lot_exits(signals: DataFrame, prices: DataFrame) -> DataFrame:
    """For each BUY (a lot), its exit bar and type, or nulls while the lot stays open.

    Times and prices travel with the signals into the search, as looking them up afterwards would shuffle every
    lot.  Prices are returned in the type they have in ``prices``, the bars that the signals were made from.
    """
    group = [c for c in signals.columns if c == "config_group"]
    price = prices.schema["close_value"].dataType
    narrow = signals.select(*group, "config_id", "coin", "idx", "open_time", F.col("price").cast(price).alias("close_value"),
                            F.col("price").cast("double").alias("price"), "signal", "min_profit", "max_loss")
    if not group:
        narrow = narrow.repartition(cpu_partitions(signals.sparkSession), "config_id", "coin")
    return narrow.groupBy(*group, "config_id", "coin").applyInArrow(_exit_search(), schema=_exit_schema(price))


def sized_lots(lots: DataFrame, configs: DataFrame, initial_balance: float = 1000.0) -> DataFrame:
    """Lots with the quantity that their configuration's fixed stake buys."""
    qty = F.col("position_sizing") * F.lit(float(initial_balance)) / F.col("entry_price").cast("double")
    return (lots.join(_configs_side(configs.select("config_id", "position_sizing")), "config_id")
            .withColumn("qty", qty).where(F.col("qty") >= 0))


def lot_fills(lots: DataFrame, configs: DataFrame, initial_balance: float = 1000.0, numbered: bool = True,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """A BUY fill per lot and a SELL fill per exit, with a fixed stake per lot.

    ``seq`` numbers an account's fills by time, the buy before any sell within
    one bar; it is a running count split by day, so a busy account is not
    numbered in a single task.  Callers that order fills themselves leave it out (``numbered=False``);
    their fills can ``keep`` further columns of the lots.
    """
    sized = sized_lots(lots, configs, initial_balance)
    buy = F.struct(F.col("entry_time").alias("ts"), F.lit(BUY).alias("side"),
                   F.col("entry_price").alias("price"))
    sell = F.struct(F.col("exit_time").alias("ts"), F.lit(SELL).alias("side"),
                    F.col("exit_price").alias("price"))
    legs = F.when(F.col("exit_idx").isNull(), F.array(buy)).otherwise(F.array(buy, sell))
    fills = sized.select(F.col("config_id").alias("account"), "coin", "entry_idx", "qty",
                         F.col("entry_price").alias("lot_price"), *keep, F.explode(legs).alias("f"))
    fills = fills.select("account", "coin", "entry_idx", "f.ts", "f.side", "f.price", "qty", "lot_price", *keep)
    if not numbered:
        return fills
    side_rank = F.when(F.col("side") == BUY, 0).otherwise(1)
    fills = fills.withColumn("_side_rank", side_rank)
    counted = running_sum(fills, ["account"], ["ts", "_side_rank", "coin", "entry_idx"],
                          F.lit(1).cast("long"), "seq", time_bucket("ts", 86400))
    return counted.select("account", "coin", "entry_idx", "ts", F.col("seq").cast("long"),
                          "side", "price", "qty", "lot_price")


def _last_close(prices: DataFrame) -> DataFrame:
    return prices.groupBy("coin").agg(F.max_by("close_value", "idx").alias("last_close"))


def book(lots: DataFrame, configs: DataFrame, prices: DataFrame,
         initial_balance: float = 1000.0, fee: float = 0.001) -> DataFrame:
    """Lots with their outcome: buy cost, sell proceeds or open value at the coin's last close.

    Quantities come from the lots themselves, so the far more numerous fills aren't matched with them.  The last
    closes, one row per coin, go to the lots, which stay where they are.
    """
    priced = sized_lots(lots, configs, initial_balance).join(F.broadcast(_last_close(prices)), "coin", "left")
    cost = F.col("qty") * F.col("entry_price").cast("double") * (1 + fee)
    proceeds = F.col("qty") * F.col("exit_price").cast("double") * (1 - fee)
    value = F.col("qty") * F.col("last_close").cast("double")
    is_open = F.col("exit_idx").isNull()
    return priced.select(
        *lots.columns, is_open.alias("is_open"), cost.alias("cost"),
        F.when(is_open, F.lit(0.0)).otherwise(proceeds).alias("proceeds"),
        F.when(is_open, value).otherwise(F.lit(0.0)).alias("open_value"))


def sweep(prices: DataFrame, configs: DataFrame, pred_col: str = "pred_5",
          initial_balance: float = 1000.0, fee: float = 0.001) -> DataFrame:
    """Final net worth of every configuration over all coins.

    Fills are booked per account = config_id by time, buys first; ``overdrawn``
    marks a configuration where some buy left the running cash at or below zero.
    Buys only lower the cash, so the last of those at one time tells for all of them.
    """
    signals = trade_signals(prices, configs, pred_col)
    outcome = book(lot_exits(signals, prices), configs, prices, initial_balance, fee)
    fills = lot_fills(outcome, configs, initial_balance, numbered=False, keep=("is_open", "cost", "proceeds", "open_value"))
    # Lots are summed up over coins where they are found.  These sums, written once, are all that the rest reads.
    bought = F.col("side") == BUY
    at_once = write_table(fills.groupBy("account", "ts", "side").agg(
        F.sum(F.when(bought, -F.col("cost")).otherwise(F.col("proceeds"))).alias("flow"),
        F.count(F.when(bought, 1)).alias("n_lots"),
        F.count(F.when(bought & F.col("is_open"), 1)).alias("n_open"),
        F.sum(F.when(bought, F.col("open_value"))).alias("open_value")), run_dir(prices.sparkSession, "flows"))
    # "BUY" sorts before "SELL".
    cash = running_sum(at_once, ["account"], ["ts", "side"], F.col("flow"), "booked", time_bucket("ts", 86400))
    per_cfg = cash.groupBy(F.col("account").alias("config_id")).agg(
        F.sum("flow").alias("flows"),
        F.max(bought & (F.lit(float(initial_balance)) + F.col("booked") <= 0)).alias("overdrawn"),
        F.sum("n_lots").alias("n_lots"), F.sum("n_open").alias("n_open"), F.sum("open_value").alias("open_value"))
    return (configs.select("config_id")
            .join(per_cfg, "config_id", "left")
            .select("config_id",
                    (F.lit(float(initial_balance)) + F.coalesce("flows", F.lit(0.0))
                     + F.coalesce("open_value", F.lit(0.0))).alias("net_worth"),
                    F.coalesce("n_lots", F.lit(0)).cast("long").alias("n_lots"),
                    F.coalesce("n_open", F.lit(0)).cast("long").alias("n_open"),
                    F.coalesce("overdrawn", F.lit(False)).alias("overdrawn")))


def backtest_by_coin(prices: DataFrame, configs: DataFrame, pred_col: str = "pred_5",
                     initial_balance: float = 1000.0, fee: float = 0.001) -> DataFrame:
    """Per configuration and coin: lots, closed lots, realised PnL and open lots' value and cost."""
    signals = trade_signals(prices, configs, pred_col)
    lots = lot_exits(signals, prices)
    outcome = book(lots, configs, prices, initial_balance, fee)
    per_coin = outcome.groupBy("config_id", "coin").agg(
        F.count("*").alias("n_lots"),
        F.sum((~F.col("is_open")).cast("long")).alias("n_closed"),
        F.sum(F.when(~F.col("is_open"), F.col("proceeds") - F.col("cost")).otherwise(0.0))
        .alias("realised_pnl"),
        F.sum("open_value").alias("open_value"),
        F.sum(F.when(F.col("is_open"), F.col("cost")).otherwise(0.0)).alias("open_cost"))
    coins = prices.select("coin").distinct().crossJoin(configs.select("config_id"))
    return (coins.join(per_coin, ["config_id", "coin"], "left")
            .select("config_id", "coin",
                    F.coalesce("n_lots", F.lit(0)).cast("long").alias("n_lots"),
                    F.coalesce("n_closed", F.lit(0)).cast("long").alias("n_closed"),
                    F.coalesce("realised_pnl", F.lit(0.0)).alias("realised_pnl"),
                    F.coalesce("open_value", F.lit(0.0)).alias("open_value"),
                    F.coalesce("open_cost", F.lit(0.0)).alias("open_cost")))


def top_configs(scores: DataFrame, configs: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` best configurations by net worth, ties to the lower config_id."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("net_worth").desc(), F.col("config_id").asc())
    best = scores.orderBy(F.col("net_worth").desc(), F.col("config_id").asc()).limit(int(k))
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
            .join(configs.select("config_id", *CONFIG_PARAMS), "config_id")
            .select("rank", "config_id", "net_worth", *CONFIG_PARAMS)
            .orderBy("rank"))


def sample_configs(spark, n: int, seed: int, bounds: dict | None = None) -> DataFrame:
    """``n`` configurations with each parameter uniform within its [lo, hi] bounds.

    Draws are hashes of (seed, config_id, parameter), so the table does not
    depend on partitioning.
    """
    from marketflow.functions.scalar import seeded_uniform
    bounds = bounds or {}
    ids = spark.range(1, int(n) + 1).withColumnRenamed("id", "config_id")
    cols = []
    for p in CONFIG_PARAMS:
        lo, hi = bounds.get(p, (-1.0, 1.0))
        u = seeded_uniform(seed, F.col("config_id"), F.lit(p))
        cols.append((F.lit(float(lo)) + (F.lit(float(hi)) - F.lit(float(lo))) * u).alias(p))
    return ids.select(F.col("config_id").cast("long"), *cols)


def bounds_of(top: DataFrame) -> dict:
    """Per parameter, the [min, max] over the given configurations (one small row)."""
    row = top.agg(*[F.min(p).alias(f"{p}_lo") for p in CONFIG_PARAMS],
                  *[F.max(p).alias(f"{p}_hi") for p in CONFIG_PARAMS]).first()
    return {p: (row[f"{p}_lo"], row[f"{p}_hi"]) for p in CONFIG_PARAMS}


def perturb_predictions(labels: DataFrame, seed: int, u: float,
                        pred_cols=("pred_5", "pred_10", "pred_100")) -> DataFrame:
    """Each prediction times (1 + e), e uniform in [-u, u] from a hash of (seed, coin, idx, column)."""
    from marketflow.functions.scalar import seeded_uniform
    out = labels
    for c in pred_cols:
        e = (seeded_uniform(seed, F.col("coin"), F.col("idx"), F.lit(c)) * 2 - 1) * float(u)
        out = out.withColumn(c, F.col(c) * (1 + e))
    return out
