"""Rules chosen on one day and tested on the next."""

import datetime as dt
import random

import numpy as np
import pytest

from fixtures import T0, d
from marketflow.operators import signals as SG
from marketflow.operators.exit_index import ExitIndex
from marketflow.operators.walk_forward import daily_flows, daily_results, walk_forward

BARS = "coin string, idx long, open_time timestamp, close_value decimal(24,8), pred_5 double"
RULES = "config_id long, buy_thr double, sell_thr double, min_profit double, max_loss double, position_sizing double"


def test_three_days(spark):
    """Rule 1 buys on any signal, rule 2 only on strong ones, rule 3 spends more than it has."""
    prices = {0: [(10, 0.2), (12, 0.0), (9, 0.0)],       # day 0: only the weak signal pays
              1: [(10, 0.2), (9, 0.0), (8, 0.9)],        # day 1: it loses, the strong one stays level
              2: [(10, 0.9), (20, 0.0), (20, 0.0)]}
    bars = [("X", 3 * day + i, T0 + dt.timedelta(days=day, minutes=i), d(price), pred)
            for day, rows in prices.items() for i, (price, pred) in enumerate(rows)]
    rules = [(1, 0.1, -1.0, 0.1, -0.5, 0.5), (2, 0.5, -1.0, 0.1, -0.5, 0.5), (3, 0.1, -1.0, 0.1, -0.5, 5.0)]
    got = walk_forward(spark.createDataFrame(bars, BARS), spark.createDataFrame(rules, RULES), fee=0.0).collect()
    day = T0.date()
    # Day 0: rule 1 buys 50 at 10 and sells at 12.  Day 1: 50 fall to 8, 62.5 bought at 8 stay level.
    # Day 2: both double 500 at the second bar.
    assert [tuple(r) for r in sorted(got)] == [
        (day + dt.timedelta(days=1), day, 1, 1100.0, 900.0, 1000.0),
        (day + dt.timedelta(days=2), day + dt.timedelta(days=1), 2, 1000.0, 1500.0, 1500.0)]


def test_days_equal_sweeps_of_their_own_rows(spark):
    draw = random.Random(8)
    bars = [(coin, 200 * day + i, T0 + dt.timedelta(days=day, minutes=7 * i), d(round(draw.uniform(8, 12), 2)), draw.uniform(-1, 1))
            for coin in "XY" for day in range(2) for i in range(60)]
    rules = [(i, *(draw.uniform(-1, 1) for _ in range(5))) for i in range(12)]
    table, configs = spark.createDataFrame(bars, BARS), spark.createDataFrame(rules, RULES)
    got = {(str(r.day), r.config_id): r.net_worth
           for r in daily_results(daily_flows(table, configs, "pred_5", 1000.0, 0.001), 1000.0).collect()}
    assert len(got) == 24
    for day in ("2024-01-01", "2024-01-02"):
        for row in SG.sweep(table.where(f"date(open_time) = '{day}'"), configs).collect():
            assert got[day, row.config_id] == pytest.approx(row.net_worth)


def test_first_exits_equal_a_plain_walk():
    draw = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 100):
        prices, sells = draw.integers(0, 9, n).astype(float), draw.random(n) < 0.4
        entries = np.flatnonzero(draw.random(n) < 0.6)
        got = ExitIndex(prices).first_exits(entries, sells, 0.3, -0.2)
        for entry, found in zip(entries, got):
            want = next((i for i in range(entry, n) if prices[entry] and (
                prices[i] / prices[entry] - 1 > 0.3 or sells[i] and prices[i] / prices[entry] - 1 < -0.2)), -1)
            assert found == want


def test_one_day_or_no_rules_choose_nothing(spark):
    bars = spark.createDataFrame([("X", 1, T0, d(1), 0.5)], BARS)
    rules = spark.createDataFrame([(1, 0.1, 0.0, 0.1, -0.1, 0.1)], RULES)
    assert walk_forward(bars, rules).count() == 0
    assert walk_forward(bars, rules.where("false")).count() == 0
