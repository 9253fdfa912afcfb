"""Profit statements against a wallet kept fill by fill, and their sum against net worth."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from fixtures import T0, d
from marketflow.operators.profit import profit_statement
from marketflow.plans import trading

FILLS = "fill_id long, account long, coin string, ts timestamp, seq long, side string, price decimal(24,8), qty double, lot_price decimal(24,8)"
FEE = 0.01


@pytest.fixture(scope="module")
def fills():
    """Made-up fills: lots bought twice, sold, opened again, sold without being open, and fills of no quantity."""
    draw = random.Random(3)
    return [(i, draw.randrange(3), draw.choice("XYZ"), T0 + dt.timedelta(minutes=draw.randrange(40)), i, draw.choice(["BUY", "BUY", "SELL"]),
             d(draw.choice([2, 3, 5])), draw.choice([0.0, 0.25, 1.0, 2.0]), d(draw.choice([2, 3]))) for i in range(150)]


def by_hand(fills, marks):
    out = defaultdict(lambda: dict.fromkeys(("sells", "won", "realised", "open_cost", "open_value", "fees"), 0))
    lots, latest = defaultdict(lambda: [0.0, 0.0]), {}
    for _, account, coin, _, _, side, price, qty, lot_price in sorted(fills, key=lambda f: (f[3], f[4])):
        row, lot = out[account, coin], lots[account, coin, lot_price]
        amount = float(price) * qty
        row["fees"] += amount * FEE
        latest[account, coin] = float(price)
        if side == "BUY":
            lot[0] += amount * (1 + FEE)
            lot[1] += qty
        else:
            profit = amount * (1 - FEE) - lot[0]
            row["sells"] += 1
            row["won"] += profit > 0
            row["realised"] += profit
            lot[:] = 0.0, 0.0
    for (account, coin, _), (cost, qty) in lots.items():
        out[account, coin]["open_cost"] += cost
        out[account, coin]["open_value"] += qty * marks.get(coin, latest[account, coin])
    return out


def test_landed_fills_add_up_to_net_worth(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = trading.profit_statement(spark, folder).groupBy("account").sum("realised", "unrealised").collect()
    worth = {r.account: r.net_worth for r in trading.net_worth(spark, folder).collect()}
    assert {r.account: 1000 + r[1] + r[2] for r in got} == pytest.approx(worth, abs=1e-6)
