"""Refresh cycles: equal to one build over all candles, also after a crash between two tables."""

import json

import pytest

from fixtures import T0, d, minute
from marketflow.operators import features as FT
from marketflow.operators import refresh as R
from marketflow.operators.bars import dollar_bars
from marketflow.plans import market
from marketflow.schemas import BAR_SCHEMA, CANDLE_SCHEMA, FEATURE_SCHEMA
from marketflow.session import run_dir
from marketflow.sources.cycles import CycleStore

HORIZONS, THRESHOLD = (1, 2), 100


def notional(coin, t):
    return 30 + (t * 37 + len(coin) * 11) % 90


def candles(spark, coin, start, end):
    return spark.createDataFrame([(coin, minute(t), d(9), d(12), d(8), d(10 + t % 5), d(1), d(notional(coin, t)), 2, d(1), d(1))
                                  for t in range(start, end)], CANDLE_SCHEMA)


def page(number, coin, start, end):
    """A made-up exchange response."""
    ms = lambda t: int((minute(t) - minute(0)).total_seconds() * 1000) + 1704067200000
    rows = [[ms(t), "9", "12", "8", str(10 + t % 5), "1", ms(t) + 59999, str(notional(coin, t)), 2, "1", "1", "0"] for t in range(start, end)]
    return number, coin, T0, json.dumps(rows)


@pytest.fixture(scope="module")
def stored(spark):
    return candles(spark, "A", 0, 400).union(candles(spark, "HALTED", 0, 30)).union(candles(spark, "BB", 300, 420))


@pytest.fixture(scope="module")
def pages(spark):
    rows = [page(1, "A", 398, 450), page(2, "A", 398, 450), page(3, "BB", 419, 620), page(4, "NEW", 0, 5), (5, "A", T0, "{}")]
    return spark.createDataFrame(rows, "page_id long, coin string, fetched_at timestamp, body string")


def started(spark, stored):
    store = CycleStore(spark, run_dir(spark, "refresh_test"))
    R.set_up(store, stored, THRESHOLD, HORIZONS)
    return store


def contents(store):
    tables = [("candles", CANDLE_SCHEMA), ("bars", BAR_SCHEMA), ("features", FEATURE_SCHEMA)]
    return [sorted(map(tuple, store.stored(name, schema).collect())) for name, schema in tables]


def test_cycle_equals_one_build_and_a_second_adds_nothing(spark, stored, pages):
    store = started(spark, stored)
    _, old_bars, old_features = contents(store)
    report = {r.coin: r for r in R.refresh(store, pages, THRESHOLD, HORIZONS).collect()}
    everything = stored.union(candles(spark, "A", 400, 450)).union(candles(spark, "BB", 420, 620)).union(candles(spark, "NEW", 0, 5))
    bars = dollar_bars(everything, THRESHOLD).collect()
    features = FT.feature_table(spark.createDataFrame(bars, BAR_SCHEMA), HORIZONS).collect()
    want = [sorted(map(tuple, rows)) for rows in (everything.collect(), bars, features)]
    assert contents(store) == want
    assert {c: r.new_candles for c, r in report.items()} == {"A": 50, "BB": 200, "HALTED": 0, "NEW": 5}
    for coin, row in report.items():
        number = lambda rows, horizon=None: sum(r[0] == coin and horizon in (None, r[1]) for r in rows)
        assert row.new_bars == number(want[1]) - number(old_bars)
        assert row.last_idx == number(want[1]) - 1
        assert row.new_features_1 == number(want[2], 1) - number(old_features, 1)
    again = R.refresh(store, pages, THRESHOLD, HORIZONS).collect()
    assert all(r.new_candles == r.new_bars == r.new_features_1 == r.new_features_2 == 0 for r in again)
    assert {r.coin: (r.last_open_time, r.last_idx) for r in again} == {c: (r.last_open_time, r.last_idx) for c, r in report.items()}
    assert list(map(len, contents(store))) == list(map(len, want))
    assert sum(spark.read.parquet(f"{store.root}/quarantine/batch={n}").count() for n in (1, 2)) == 1


def test_a_crash_between_two_tables_leaves_no_gap_and_no_repeat(spark, stored, pages, monkeypatch):
    store = started(spark, stored)
    add = CycleStore.add

    def crash(self, name, rows):
        if name == "features":
            raise RuntimeError("stopped")
        return add(self, name, rows)

    monkeypatch.setattr(CycleStore, "add", crash)
    with pytest.raises(RuntimeError):
        R.refresh(store, pages, THRESHOLD, HORIZONS)
    monkeypatch.setattr(CycleStore, "add", add)
    resumed = CycleStore(spark, store.root)
    assert resumed.cycle == 1
    report = R.refresh(resumed, pages, THRESHOLD, HORIZONS).collect()
    assert sum(r.new_candles for r in report) == 255
    candle_count, bar_count, _ = map(len, contents(resumed))
    assert candle_count == stored.count() + 255
    assert bar_count == sum(r.last_idx + 1 for r in report if r.last_idx is not None)


def test_only_candles_that_can_change_something_are_read(spark, stored, pages):
    """The time filter reaches the scan, and the halted coin does not widen it."""
    store = started(spark, stored)
    state = store.last_commit(R.report_schema(HORIZONS))
    fresh = store.add("candles", candles(spark, "A", 400, 402))
    needed = R.needed_candles(store, state, fresh)
    plan = needed._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(open_time" in plan
    assert needed.count() < 10


def test_landed_pages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.coin: r.new_candles for r in market.market_refresh(spark, folder, horizons=(5,)).collect() if r.new_candles}
    assert got == {r.coin: r["count"] for r in market.ingest_kline_pages(spark, folder).groupBy("coin").count().collect()}
