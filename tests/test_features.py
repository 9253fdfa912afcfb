import pytest

from marketflow.operators.features import feature_table

from fixtures import ramp_bars

EXPECTED = {
    "high_low_swing": 0.010101, "price_swing": 0.008418,
    "close_mdev_20": 0.781984, "close_mdev_100": 0.657225, "close_oscillator": 0.636033,
    "volume_mdev_20": 0, "volume_mdev_100": 0, "volume_oscillator": 1,
    "trades_mdev_20": 0, "trades_mdev_100": 0, "trades_oscillator": 1,
    "tbav_mdev_20": 0.8, "tbav_mdev_100": 0.8, "tbav_oscillator": 1,
    "rsi": 100, "cci": 118.634203,
    "bb_band_range": 0.149537, "bb_up_mdev": 0.003895, "bb_lo_mdev": 0.135781,
    "stoch": 1.031915, "aroon_up": 100, "aroon_down": 10,
}


def test_ramp_gives_one_row(spark):
    rows = feature_table(ramp_bars(spark), horizons=(5,)).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["idx"] == 500 and float(r["close_value"]) == 600
    assert r["prediction"] == pytest.approx(0.008333, abs=1e-6)
    for name, value in EXPECTED.items():
        assert r[name] == pytest.approx(value, abs=1e-6), name


def test_high_prices_keep_aroon_sentinel(spark):
    r = feature_table(ramp_bars(spark, offset=10000), horizons=(5,)).collect()[0]
    assert r.aroon_down == 5


def test_flat_prices_give_null_ratios(spark):
    from pyspark.sql import functions as F
    flat = ramp_bars(spark).withColumn("close_value", F.lit(100).cast("decimal(24,8)")) \
        .withColumn("high", F.lit(100).cast("decimal(24,8)")) \
        .withColumn("low", F.lit(100).cast("decimal(24,8)")) \
        .withColumn("open_value", F.lit(100).cast("decimal(24,8)"))
    r = feature_table(flat, horizons=(5,)).collect()[0]
    assert r.rsi is None and r.cci is None and r.stoch is None
    assert r.aroon_up == 10 and r.aroon_down == 10


def test_short_history_gives_no_rows(spark):
    assert feature_table(ramp_bars(spark, n=505), horizons=(5,)).count() == 0


def test_chunking_does_not_change_results(spark):
    bars = ramp_bars(spark, n=700)
    whole = feature_table(bars, horizons=(5,)).orderBy("idx").collect()
    split = feature_table(bars, horizons=(5,), chunk_size=37).orderBy("idx").collect()
    assert len(whole) == len(split) == 700 - 505
    for a, b in zip(whole, split):
        for k, v in a.asDict().items():
            assert b[k] == pytest.approx(v) if isinstance(v, float) else b[k] == v
