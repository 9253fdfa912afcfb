"""Repairs after late candles: equal to one build over all candles, with everything else kept."""

import datetime as dt

import pytest

from fixtures import d, minute
from marketflow.operators import features as FT
from marketflow.operators import repair as R
from marketflow.operators.bars import dollar_bars
from marketflow.plans import market
from marketflow.schemas import BAR_SCHEMA, CANDLE_SCHEMA, FEATURE_SCHEMA
from marketflow.session import run_dir
from marketflow.sources.cycles import CycleStore

HORIZONS, THRESHOLD = (1, 2), 100


def candles(spark, coin, minutes):
    notional = lambda t: 30 + (t * 37 + len(coin) * 11) % 90
    return spark.createDataFrame([(coin, minute(t), d(9), d(12), d(8), d(10 + t % 5), d(1), d(notional(t)), 2, d(1), d(1))
                                  for t in minutes], CANDLE_SCHEMA)


@pytest.fixture(scope="module")
def cases(spark):
    """Stored candles and all candles: an outage in the middle, two outages, a late start, a late end, a new coin and none late."""
    late = {"MID": range(500, 530), "TWICE": [*range(300, 310), *range(700, 745)], "START": range(0, 40),
            "END": range(880, 900), "NEW": range(900), "SAME": ()}
    have = [candles(spark, coin, [t for t in range(900) if t not in gone]) for coin, gone in late.items() if coin != "NEW"]
    everything = [candles(spark, coin, range(900)) for coin in late]
    union = lambda frames: spark.createDataFrame([row for frame in frames for row in frame.collect()], CANDLE_SCHEMA)
    return union(have), union(everything)


def build(spark, stored):
    bars = dollar_bars(stored, THRESHOLD).collect()
    features = FT.feature_table(spark.createDataFrame(bars, BAR_SCHEMA), HORIZONS).collect()
    return bars, features


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows)


def not_kept(old_bars, new_bars, new_features):
    """The definition, row by row: a feature row is kept if all bars it looks at are, under rising old numbers."""
    number = {(b.coin, *b[2:]): b.idx for b in old_bars}
    was = {(b.coin, b.idx): number.get((b.coin, *b[2:])) for b in new_bars}
    out = {}
    for f in new_features:
        seen = [was[f.coin, i] for i in range(f.idx - 100 * f.aggregation, f.idx + f.aggregation + 1)]
        if None in seen or any(b - a != 1 for a, b in zip(seen, seen[1:])):
            out[f.coin, f.aggregation, f.idx] = was[f.coin, f.idx]
    return out


@pytest.mark.parametrize("reach", [dt.timedelta(minutes=7), R.FIRST_REACH])
def test_repair_equals_one_build(spark, cases, monkeypatch, reach):
    monkeypatch.setattr(R, "FIRST_REACH", reach)
    before, after = cases
    store = CycleStore(spark, run_dir(spark, "repair_test"))
    R.set_up(store, before, THRESHOLD, HORIZONS)
    replaced = R.repair(store, after, THRESHOLD, HORIZONS).collect()
    old_bars, _ = build(spark, before)
    bars, features = build(spark, after)
    assert {(r.coin, r.aggregation, r.idx): r.old_idx for r in replaced} == not_kept(old_bars, bars, features)
    assert {r.coin for r in replaced} == {"MID", "TWICE", "START", "END", "NEW"}
    assert len(replaced) < len(features)
    assert sorted(store.latest("bars", BAR_SCHEMA).collect()) == sorted(bars)
    assert rounded(store.latest("features", FEATURE_SCHEMA).collect()) == rounded(features)

    again = CycleStore(spark, store.root)
    assert again.cycle == 2
    assert R.repair(again, after, THRESHOLD, HORIZONS).count() == 0
    assert CycleStore(spark, store.root).cycle == 2


def test_bars_are_rebuilt_only_until_they_meet_the_old_ones(spark, cases):
    before, after = (c.where("coin = 'MID'") for c in cases)
    old = dollar_bars(before, THRESHOLD)
    rebuilt, ranges = R.rebuilt_ranges(old, after, after.join(before, ["coin", "open_time"], "left_anti"), THRESHOLD)
    row = ranges.first()
    assert row.met_idx < old.count() - 1
    assert rebuilt.count() == row.met_idx + row["shift"] - row.after_idx < 60


def test_landed_history(spark, data_root):
    """Late rows of the stored history: only coins with late minutes have rows, and a second run has none."""
    folder, store = f"{data_root}/sf0.001", run_dir(spark, "repair_history_test")
    rows = market.repair_history(spark, folder, horizons=(5,), store=store)
    assert rows.columns[:4] == ["coin", "aggregation", "idx", "old_idx"]
    assert rows.count() == rows.select("coin", "aggregation", "idx").distinct().count() > 0
    assert market.repair_history(spark, folder, horizons=(5,), store=store).count() == 0


def test_kept_rows_are_renumbered_without_a_shuffle(spark):
    """One bar came in at number 150; what looks at neither it nor a later neighbour of it only moves."""
    bars = spark.range(300).selectExpr("'A' coin", "id idx", "case when id < 150 then id when id > 150 then id - 1 end old_idx")
    old = spark.createDataFrame([("A", 1, i, minute(i), d(1), *[0.0] * 23) for i in (120, 149, 200, 260)], FEATURE_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = R.kept_features(old, R.bar_runs(bars))
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.idx, r.open_time) for r in kept.collect()) == [(120, minute(120)), (261, minute(260))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
