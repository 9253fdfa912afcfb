"""Laws of the seeded and model-based operators, on small inputs built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from marketflow.operators import signals as SG
from marketflow.schemas import FEATURE_NAMES, FEATURE_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _labels(spark):
    rows = [("X", i, T0 + dt.timedelta(minutes=i), Decimal(100 + i),
             (i - 10) / 1000.0, None if i % 4 == 0 else 0.01 * i, -0.002 * i) for i in range(40)]
    rows.append(("Y", 0, T0, Decimal(5), 0.0, None, None))
    return spark.createDataFrame(
        rows, "coin string, idx long, open_time timestamp, close_value decimal(24,8), "
              "pred_5 double, pred_10 double, pred_100 double")


def test_perturbation_is_bounded_seeded_and_partition_free(spark):
    labels = _labels(spark)
    cols = ["pred_5", "pred_10", "pred_100"]
    same = SG.perturb_predictions(labels, seed=5, u=0.0).orderBy("coin", "idx").collect()
    assert same == labels.orderBy("coin", "idx").collect()
    a = SG.perturb_predictions(labels.coalesce(1), seed=5, u=0.05).orderBy("coin", "idx").toPandas()
    b = SG.perturb_predictions(labels.repartition(5), seed=5, u=0.05).orderBy("coin", "idx").toPandas()
    base = labels.orderBy("coin", "idx").toPandas()
    for c in cols:
        assert a[c].isna().equals(base[c].isna())
        x, y = a[c].to_numpy(float), base[c].to_numpy(float)
        ok = ~np.isnan(y)
        assert (np.abs(x[ok] - y[ok]) <= 0.05 * np.abs(y[ok]) + 1e-15).all()
        assert np.allclose(a[c].to_numpy(float)[ok], b[c].to_numpy(float)[ok], rtol=0, atol=0)


def test_sampled_configs_stay_in_bounds_and_repeat(spark):
    bounds = {"buy_thr": (0.0, 0.01), "sell_thr": (-0.01, 0.0), "min_profit": (0.05, 0.05),
              "max_loss": (-0.2, -0.1), "position_sizing": (0.1, 0.3)}
    a = SG.sample_configs(spark, 50, seed=9, bounds=bounds).orderBy("config_id").toPandas()
    b = SG.sample_configs(spark, 50, seed=9, bounds=bounds).orderBy("config_id").toPandas()
    c = SG.sample_configs(spark, 50, seed=10, bounds=bounds).orderBy("config_id").toPandas()
    assert list(a["config_id"]) == list(range(1, 51))
    assert a.equals(b) and not a.equals(c)
    for p, (lo, hi) in bounds.items():
        assert ((a[p] >= lo) & (a[p] <= hi)).all()
    assert (a["min_profit"] == 0.05).all()


def _planted(spark, n=600):
    """Feature rows whose label is a fixed linear function of three inputs plus small noise."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        feats = rng.normal(size=len(FEATURE_NAMES))
        label = 0.5 * feats[0] - 0.25 * feats[5] + 0.1 * feats[14] + rng.normal(scale=0.01)
        rows.append(("X" if i % 2 else "Y", 5, i, T0 + dt.timedelta(minutes=i),
                     Decimal(100 + i % 7), *[float(v) for v in feats], float(label)))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)
