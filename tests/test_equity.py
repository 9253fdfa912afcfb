"""The equity curve against the net worth at single hours, and its laws."""

import datetime as dt
import random

import pytest
from marketflow.operators.equity import equity_curve
from marketflow.plans import trading
from fixtures import T0, d

FILLS = "fill_id long, account long, coin string, ts timestamp, seq long, side string, price decimal(24,8), qty double, lot_price decimal(24,8)"


@pytest.fixture(scope="module")
def book(spark):
    """Made-up fills and marks: lots bought twice, sold and opened again, fills on the hour, coins without marks."""
    draw = random.Random(5)
    fills, marks = [], []
    for i in range(160):
        minutes = draw.choice([0, 60, 180, draw.randrange(900)])
        price = d(draw.choice([2, 3, 5]))
        fills.append((i, draw.randrange(3), draw.choice("XYZ"), T0 + dt.timedelta(minutes=minutes), i,
                      draw.choice(["BUY", "BUY", "SELL"]), price, draw.choice([0.0, 0.1, 0.7, 2.0]), d(draw.choice([2, 3]))))
    for _ in range(60):
        marks.append((draw.choice("XY"), T0 + dt.timedelta(minutes=draw.choice([120, draw.randrange(900)])),
                      draw.choice([d(4), d(0), d(-1), None, d(6)])))
    return (spark.createDataFrame(fills + [(900, 7, "X", T0 + dt.timedelta(minutes=899), 0, "SELL", d(2), 1.0, d(2))], FILLS),
            spark.createDataFrame(marks, "coin string, ts timestamp, price decimal(24,8)"))


def test_last_hour_holds_every_fill(spark, data_root):
    folder = f"{data_root}/sf0.01"
    curve = trading.equity_curve(spark, folder).toPandas()
    last = curve[curve["at"] == curve["at"].max()].set_index("account")
    want = trading.net_worth(spark, folder, at=curve["at"].max().to_pydatetime()).toPandas().set_index("account")
    assert len(last) == len(want) > 0
    assert (last.net_worth.reindex(want.index) - want.net_worth).abs().max() < 1e-6


def test_no_fills(book):
    fills, marks = book
    assert equity_curve(fills.where("false"), marks, T0).count() == 0
