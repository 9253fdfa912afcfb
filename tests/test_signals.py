import datetime as dt
from decimal import Decimal

import pytest

from marketflow.operators.signals import (backtest_by_coin, book, lot_exits, lot_fills, sweep, trade_signals)

LABELS = "coin string, idx long, open_time timestamp, close_value decimal(24,8), pred_5 double"
CONFIGS = ("config_id long, buy_thr double, sell_thr double, min_profit double, max_loss double, "
           "position_sizing double")
T = dt.datetime(2024, 1, 1)
PRICES = [100, 98, 97, 100, 104, 106]
PREDS = [0.01, 0.0, -0.01, 0.005, 0.0, 0.02]


def labels(spark):
    rows = [("X", i, T + dt.timedelta(minutes=i), Decimal(p), q)
            for i, (p, q) in enumerate(zip(PRICES, PREDS))]
    return spark.createDataFrame(rows, LABELS)


def configs(spark):
    return spark.createDataFrame([(1, 0.005, -0.005, 0.05, -0.01, 0.05)], CONFIGS)


def test_signals_thresholds(spark):
    got = [r.signal for r in trade_signals(labels(spark), configs(spark)).orderBy("idx").collect()]
    assert got == ["BUY", "HOLD", "SELL", "BUY", "HOLD", "BUY"]


def test_lot_exits(spark):
    lots = lot_exits(trade_signals(labels(spark), configs(spark)), labels(spark)).orderBy("entry_idx").collect()
    assert [(r.entry_idx, r.exit_idx, r.exit_type) for r in lots] == [
        (0, 2, "stop"), (3, 5, "profit"), (5, None, None)]


def test_sweep_net_worth(spark):
    r = sweep(labels(spark), configs(spark)).first()
    assert r.net_worth == pytest.approx(1001.2485)
    assert (r.n_lots, r.n_open, r.overdrawn) == (3, 1, False)


def test_by_coin_adds_up(spark):
    r = backtest_by_coin(labels(spark), configs(spark)).first()
    assert 1000 + r.realised_pnl + r.open_value - r.open_cost == pytest.approx(1001.2485)
    assert (r.n_lots, r.n_closed) == (3, 2)


def test_lots_are_booked_without_their_fills(spark):
    lots = spark.createDataFrame([(1, "AAA", 0, 10.0, 2, 20.0), (1, "AAA", 1, 20.0, None, None)],
                                 "config_id long, coin string, entry_idx long, entry_price double, exit_idx long, exit_price double")
    configs = spark.createDataFrame([(1, 0.1)], "config_id long, position_sizing double")
    prices = spark.createDataFrame([("AAA", 0, 10.0), ("AAA", 3, 40.0)], "coin string, idx long, close_value double")
    booked = book(lots, configs, prices, initial_balance=1000.0, fee=0.0).orderBy("entry_idx").collect()
    assert [(b.is_open, b.cost, b.proceeds, b.open_value) for b in booked] == [(False, 100.0, 200.0, 0.0), (True, 100.0, 0.0, 200.0)]


def test_exits_are_searched_without_shuffling_every_signal(spark):
    configs = spark.createDataFrame([(i, 0.0, -0.01, 0.05, -0.1, 0.1) for i in range(20)], CONFIGS)
    exits = lot_exits(trade_signals(labels(spark), configs), labels(spark))
    assert "hashpartitioning(config_id" not in exits._jdf.queryExecution().toString()
    assert exits.select("config_id").distinct().count() == 20


@pytest.mark.parametrize("stake, overdrawn", [(0.4, False), (0.6, True)])
def test_buys_at_one_time_count_together_and_fills_stay_unnumbered(spark, stake, overdrawn):
    both = labels(spark).where("idx = 0").selectExpr("explode(array('X', 'Y')) coin", "idx", "open_time", "close_value", "pred_5")
    configs = spark.createDataFrame([(1, 0.0, -1.0, 9.0, -1.0, stake)], CONFIGS)
    row = sweep(both, configs).first()
    assert (row.n_lots, row.n_open, row.overdrawn) == (2, 2, overdrawn)
    fills = lot_fills(lot_exits(trade_signals(both, configs), both), configs, numbered=False)
    assert "seq" not in fills.columns and fills.count() == 2


def test_lots_get_times_and_prices_without_a_shuffle(spark):
    """Bars too many to be sent to every task must not draw all lots into a join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        exits = lot_exits(trade_signals(labels(spark), configs(spark)), labels(spark))
        assert "SortMergeJoin" not in exits._jdf.queryExecution().executedPlan().toString()
        row = exits.where("entry_idx = 3").first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert (row.entry_time, row.entry_price) == (T + dt.timedelta(minutes=3), Decimal(100))
    assert (row.exit_time, row.exit_price) == (T + dt.timedelta(minutes=5), Decimal(106))
