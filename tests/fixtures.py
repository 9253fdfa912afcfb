"""Small hand-built inputs for the worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketflow.schemas import BAR_SCHEMA, CANDLE_SCHEMA

# Naive datetimes are read as UTC: the tests pin the process time zone to UTC.
T0 = dt.datetime(2024, 1, 1, 0, 0)


def minute(t: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=t)


def d(x) -> Decimal:
    return Decimal(str(x))


def bar_example_candles(spark, coin="X"):
    """Seven minutes with quote volumes 60, 40, 10, 150, 30, 80, 20."""
    qv = [60, 40, 10, 150, 30, 80, 20]
    rows = [(coin, minute(t), d(10 + t), d(12 + t), d(9 + t), d(11 + t), d(1), d(q), 2,
             d("0.5"), d(q / 2)) for t, q in enumerate(qv)]
    return spark.createDataFrame(rows, CANDLE_SCHEMA)


def ramp_bars(spark, n=506, coin="R", offset=0):
    """Bars j = 0..n-1 with close 100+j, open and low 99+j, high 101+j."""
    rows = []
    for j in range(n):
        c = 100 + j + offset
        rows.append((coin, j, minute(j), minute(j), d(c - 1), d(c), d(c + 1), d(c - 1),
                     d(2), 3, d(1)))
    return spark.createDataFrame(rows, BAR_SCHEMA)
