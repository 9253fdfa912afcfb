"""Jobs over wallet fills, price marks and rule configurations.

Rule evaluation reads the realised-label matrix, which is written once to the
shared folder and re-read, so the sweep does not recompute bars and
indicators for every use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import equity
from marketflow.operators import features as FT
from marketflow.operators import ledger as L
from marketflow.operators import profit
from marketflow.operators import signals as SG
from marketflow.operators import walk_forward as WF
from marketflow.plans.market import bars_table
from marketflow.schemas import CONFIG_PARAMS, DEFAULT_THRESHOLD, HORIZONS
from marketflow.session import run_dir
from marketflow.sources import sinks
from marketflow.sources.tables import first_stored, read_table

NOISE_LEVELS = (0.0, 0.01, 0.05, 0.1)


def _store(spark, job, store):
    return store or run_dir(spark, job)


def _fills(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Accepted fills; rejects are written to a quarantine table with their reason."""
    accepted, rejects = L.clean_fills(read_table(spark, data_dir, "wallet_fills"))
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine")
    return accepted


def labels(spark: SparkSession, data_dir: str, root: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Realised-label matrix, written under ``root`` and read back."""
    path = f"{root}/labels"
    if not sinks.table_exists(spark, path):
        matrix = FT.label_matrix(FT.feature_table(bars_table(spark, data_dir, root, threshold), HORIZONS))
        sinks.write_table(matrix, path, sort_by=["coin", "idx"])
    return spark.read.parquet(path)


def configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_configs").select("config_id", *CONFIG_PARAMS)


# ---------------------------------------------------------------- ledger

def cash_ledger(spark, data_dir, initial_balance=1000.0, fee=0.001, store=None) -> DataFrame:
    root = _store(spark, "cash_ledger", store)
    return L.cash_ledger(_fills(spark, data_dir, root), initial_balance, fee)


def open_positions(spark, data_dir, at=None, store=None) -> DataFrame:
    root = _store(spark, "open_positions", store)
    return L.open_positions(_fills(spark, data_dir, root), at).select(
        "account", "coin", "lot_price", "qty")


def asof_price(spark, data_dir, store=None) -> DataFrame:
    root = _store(spark, "asof_price", store)
    return L.asof_price(_fills(spark, data_dir, root), read_table(spark, data_dir, "price_marks"))


def net_worth(spark, data_dir, at=None, initial_balance=1000.0, fee=0.001, store=None) -> DataFrame:
    root = _store(spark, "net_worth", store)
    if at is None:
        at = read_table(spark, data_dir, "wallet_fills").agg(F.max("ts")).first()[0]
    return L.net_worth(_fills(spark, data_dir, root), read_table(spark, data_dir, "price_marks"),
                       at, initial_balance, fee)


def profit_statement(spark, data_dir, fee=0.001, store=None) -> DataFrame:
    """Realised and open profit of every account per coin, up to the last fill."""
    root = _store(spark, "profit_statement", store)
    at = read_table(spark, data_dir, "wallet_fills").agg(F.max("ts")).first()[0]
    return profit.profit_statement(_fills(spark, data_dir, root), read_table(spark, data_dir, "price_marks"), at, fee)


def equity_curve(spark, data_dir, initial_balance=1000.0, fee=0.001, store=None) -> DataFrame:
    """Hourly net worth and drawdown of every account up to the last fill."""
    root = _store(spark, "equity_curve", store)
    latest = F.coalesce(F.max("ts"), F.timestamp_seconds(F.lit(0)))
    until = read_table(spark, data_dir, "wallet_fills").agg(latest).first()[0]
    return equity.equity_curve(_fills(spark, data_dir, root), read_table(spark, data_dir, "price_marks"),
                               until, initial_balance, fee)


# ------------------------------------------------------------- signals

def trade_signals(spark, data_dir, pred_col="pred_5", store=None) -> DataFrame:
    root = _store(spark, "trade_signals", store)
    out = SG.trade_signals(labels(spark, data_dir, root), configs(spark, data_dir), pred_col)
    return out.select("config_id", "coin", "idx", "open_time", "price", "pred", "signal")


def lot_exits(spark, data_dir, pred_col="pred_5", store=None) -> DataFrame:
    root = _store(spark, "lot_exits", store)
    bars = labels(spark, data_dir, root)
    return SG.lot_exits(SG.trade_signals(bars, configs(spark, data_dir), pred_col), bars)


def lot_fills(spark, data_dir, initial_balance=1000.0, store=None) -> DataFrame:
    root = _store(spark, "lot_fills", store)
    cfg = configs(spark, data_dir)
    bars = labels(spark, data_dir, root)
    lots = SG.lot_exits(SG.trade_signals(bars, cfg), bars)
    return SG.lot_fills(lots, cfg, initial_balance)


def parameter_sweep(spark, data_dir, pred_col="pred_5", store=None) -> DataFrame:
    root = _store(spark, "parameter_sweep", store)
    return SG.sweep(labels(spark, data_dir, root), configs(spark, data_dir), pred_col)


def single_run_backtest(spark, data_dir, config_id: int = 1, store=None) -> DataFrame:
    root = _store(spark, "single_run_backtest", store)
    one = configs(spark, data_dir).where(F.col("config_id") == F.lit(int(config_id)))
    return SG.backtest_by_coin(labels(spark, data_dir, root), one)


def top_configs(spark, data_dir, k: int = 2, store=None) -> DataFrame:
    root = _store(spark, "top_configs", store)
    cfg = configs(spark, data_dir)
    scores = sinks.write_table(SG.sweep(labels(spark, data_dir, root), cfg), f"{root}/sweep")
    return SG.top_configs(scores, cfg, k)


def sample_configs(spark, data_dir, n: int = 100, seed: int = 7, from_top: bool = True,
                   store=None) -> DataFrame:
    """Random configurations within the span of the current best two (or [-1, 1])."""
    bounds = None
    if from_top:
        bounds = SG.bounds_of(top_configs(spark, data_dir, 2, store))
    return SG.sample_configs(spark, n, seed, bounds)


def perturb_predictions(spark, data_dir, seed: int = 7, u: float = 0.05, store=None) -> DataFrame:
    root = _store(spark, "perturb_predictions", store)
    return SG.perturb_predictions(labels(spark, data_dir, root), seed, u)


def sensitivity_sweep(spark, data_dir, levels=NOISE_LEVELS, seed: int = 7, store=None) -> DataFrame:
    """Net worth of every configuration under each level of seeded prediction noise."""
    root = _store(spark, "sensitivity_sweep", store)
    lab = labels(spark, data_dir, root)
    cfg = configs(spark, data_dir)
    parts = []
    for u in levels:
        noisy = SG.perturb_predictions(lab, seed, u)
        parts.append(SG.sweep(noisy, cfg).withColumn("noise", F.lit(float(u))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("noise", "config_id", "net_worth", "n_lots", "n_open", "overdrawn")


def evolution_search(spark, data_dir, rounds: int = 3, population: int = 20, seed: int = 7,
                     keep: int = 2, store=None) -> DataFrame:
    """Rounds of sweep, keep the best two, and resample within their span.

    Round 0 sweeps the stored rule configurations; each later round draws
    ``population`` configurations within the [min, max] of the previous
    round's winners.  Returns the winners of every round.
    """
    root = _store(spark, "evolution_search", store)
    lab = labels(spark, data_dir, root)
    cfg = configs(spark, data_dir)
    winners = []
    for r in range(rounds + 1):
        scores = sinks.write_table(SG.sweep(lab, cfg), f"{root}/round_{r}")
        top = sinks.write_table(SG.top_configs(scores, cfg, keep), f"{root}/top_{r}")
        winners.append(top.withColumn("round", F.lit(r)))
        if r < rounds:
            cfg = sinks.write_table(
                SG.sample_configs(spark, population, seed + r + 1, SG.bounds_of(top)),
                f"{root}/population_{r + 1}")
    out = winners[0]
    for w in winners[1:]:
        out = out.unionByName(w)
    return out.select("round", "rank", "config_id", "net_worth", *CONFIG_PARAMS)


def walk_forward_rules(spark, data_dir, pred_col="pred_5") -> DataFrame:
    """The best rule configuration of each day of stored predictions, tested on the day after."""
    stored = first_stored(read_table(spark, data_dir, "stored_predictions"), ["coin", "idx"])
    return WF.walk_forward(stored, configs(spark, data_dir), pred_col)
