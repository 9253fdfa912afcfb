from marketflow.operators.bars import bar_assignment, dollar_bars, latest_bars

from fixtures import bar_example_candles, minute


def _rows(df):
    return [r.asDict() for r in df.orderBy("coin", "idx").collect()]


def test_shared_boundary_bars(spark):
    bars = _rows(dollar_bars(bar_example_candles(spark), threshold=100))
    assert [(b["open_time"], b["end_time"]) for b in bars] == [
        (minute(0), minute(2)), (minute(2), minute(3)), (minute(3), minute(5))]
    assert [float(b["open_value"]) for b in bars] == [10, 12, 13]
    assert [float(b["close_value"]) for b in bars] == [13, 14, 16]
    assert [float(b["high"]) for b in bars] == [14, 15, 17]
    assert [float(b["low"]) for b in bars] == [9, 11, 12]
    assert [float(b["volume"]) for b in bars] == [3, 2, 3]
    assert [b["trades"] for b in bars] == [6, 4, 6]
    assert [float(b["taker_buy_asset_volume"]) for b in bars] == [1.5, 1.0, 1.5]


def test_disjoint_bars(spark):
    bars = _rows(dollar_bars(bar_example_candles(spark), threshold=100, share_boundary=False))
    assert [(b["open_time"], b["end_time"]) for b in bars] == [
        (minute(0), minute(2)), (minute(3), minute(3)), (minute(4), minute(5))]


def test_assignment(spark):
    rows = bar_assignment(bar_example_candles(spark), threshold=100).orderBy("open_time").collect()
    assert [r.bar_idx for r in rows] == [0, 0, 0, 1, 2, 2, 3]
    assert [r.closes for r in rows] == [False, False, True, True, False, True, False]
    assert [float(r.running_total) for r in rows] == [60, 100, 110, 150, 30, 110, 20]


def test_latest_bars_walk_backwards(spark):
    bars = _rows(latest_bars(bar_example_candles(spark), n=7, threshold=100))
    # Newest first: 20, 80 (100 total, not above), 30 -> closes at minute 4.
    assert bars[0]["open_time"] == minute(6) and bars[0]["end_time"] == minute(4)
    assert all(b["open_time"] >= b["end_time"] for b in bars)
