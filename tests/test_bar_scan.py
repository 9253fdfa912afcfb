"""The chunked dollar-bar walk equals one sequential walk, for any cut points."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.operators import bar_scan
from marketflow.operators import bars as B
from marketflow.sources.tables import candles as clean_candles


@settings(max_examples=400, deadline=None)
@given(units=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=80),
       threshold=st.integers(min_value=1, max_value=60),
       cuts=st.lists(st.integers(min_value=1, max_value=79), max_size=6))
def test_chunked_walk_equals_sequential_walk(units, threshold, cuts):
    units = np.array(units, dtype=np.int64)
    cuts = sorted({c for c in cuts if c < len(units)})
    want_bar, want_closes, want_running, _ = bar_scan.walk(units, threshold)
    parts = np.split(units, cuts)
    starts = bar_scan.resolve([bar_scan.summarise(p, threshold) for p in parts])
    got = [bar_scan.walk(p, threshold, s) for p, (s, _) in zip(parts, starts)]
    assert np.array_equal(np.concatenate([g[0] + off for g, (_, off) in zip(got, starts)]), want_bar)
    assert np.array_equal(np.concatenate([g[1] for g in got]), want_closes)
    assert np.array_equal(np.concatenate([g[2] for g in got]), want_running)


def test_spark_assignment_ignores_chunk_length(spark, data_root):
    candles = clean_candles(spark, os.path.join(data_root, "sf0.01"))
    whole = B.bar_assignment(candles, 100000, chunk_minutes=10 ** 9).toPandas()
    short = B.bar_assignment(candles, 100000, chunk_minutes=37).toPandas()
    key = ["coin", "open_time"]
    whole = whole.sort_values(key).reset_index(drop=True)
    short = short.sort_values(key).reset_index(drop=True)
    assert len(whole) == len(short) > 0
    assert whole.equals(short)
