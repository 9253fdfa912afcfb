"""Jobs against their DuckDB reference SQL on the sf0.01 tables.

Each pair runs the Spark job with its default parameters and the SQL over the
same Parquet files, then compares the rows by key: exact for keys, strings,
integers and times, within 1e-6 relative for doubles and decimals.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from marketflow.plans import market, reference_sql as ref, trading

duckdb = pytest.importorskip("duckdb")

CASES = [
    (market.landed_candles, ref.LANDED_CANDLES_SQL, ["coin", "open_time"]),
    (market.candles_from_ticks, ref.CANDLES_FROM_TICKS_SQL, ["coin", "open_time"]),
    (market.ingest_kline_pages, ref.INGEST_KLINE_PAGES_SQL, ["coin", "open_time"]),
    (market.dollar_bars, ref.DOLLAR_BARS_SQL, ["coin", "idx"]),
    (market.dollar_bars_disjoint, ref.DOLLAR_BARS_DISJOINT_SQL, ["coin", "idx"]),
    (market.bar_assignment, ref.BAR_ASSIGNMENT_SQL, ["coin", "open_time"]),
    (market.latest_bars, ref.LATEST_BARS_SQL, ["coin", "idx"]),
    (market.extend_bars, ref.EXTEND_BARS_SQL, ["coin", "idx"]),
    (market.high_water_marks, ref.HIGH_WATER_MARKS_SQL, ["coin"]),
    (market.pending_ranges, ref.PENDING_RANGES_SQL, ["coin"]),
    (market.backfill_pages, ref.BACKFILL_PAGES_SQL, ["coin", "chunk_no", "page_no"]),
    (market.last_n_candles, ref.LAST_N_CANDLES_SQL, ["coin", "open_time"]),
    (market.feature_table, ref.FEATURE_TABLE_SQL, ["coin", "aggregation", "idx"]),
    (market.block_stats, ref.BLOCK_STATS_SQL, ["coin", "aggregation", "idx"]),
    (market.typical_prices, ref.TYPICAL_PRICES_SQL, ["coin", "aggregation", "idx"]),
    (market.bollinger_bands, ref.BOLLINGER_BANDS_SQL, ["coin", "aggregation", "idx"]),
    (market.moving_averages, ref.MOVING_AVERAGES_SQL, ["coin", "aggregation", "idx"]),
    (market.latest_features, ref.LATEST_FEATURES_SQL, ["coin", "aggregation", "idx"]),
    (market.feature_resume_points, ref.FEATURE_RESUME_POINTS_SQL, ["coin", "aggregation"]),
    (market.extend_features, ref.EXTEND_FEATURES_SQL, ["coin", "aggregation", "idx"]),
    (market.label_matrix, ref.LABEL_MATRIX_SQL, ["coin", "idx"]),
    (trading.cash_ledger, ref.CASH_LEDGER_SQL, ["fill_id"]),
    (trading.open_positions, ref.OPEN_POSITIONS_SQL, ["account", "coin", "lot_price"]),
    (trading.asof_price, ref.ASOF_PRICE_SQL, ["fill_id"]),
    (trading.net_worth, ref.NET_WORTH_SQL, ["account"]),
    (trading.lot_exits, ref.LOT_EXITS_SQL, ["config_id", "coin", "entry_idx"]),
    (trading.parameter_sweep, ref.PARAMETER_SWEEP_SQL, ["config_id"]),
    (trading.single_run_backtest, ref.SINGLE_RUN_BACKTEST_SQL, ["config_id", "coin"]),
    (trading.top_configs, ref.TOP_CONFIGS_SQL, ["rank"]),
]


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{sf_dir}/{name}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], Decimal):
            df[c] = s.astype(float)
    return df


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got = _normalise(got).sort_values(keys, kind="stable").reset_index(drop=True)
    want = _normalise(want).sort_values(keys, kind="stable").reset_index(drop=True)
    for c in got.columns:
        x, y = got[c], want[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(x, y, rtol=1e-6, atol=1e-9) | (np.isnan(x) & np.isnan(y))
        else:
            same = ((x == y) | (x.isna() & y.isna())).to_numpy()
        assert same.all(), f"{c}: {int((~same).sum())} rows differ"


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, con, job, sql, keys):
    got = job(spark, sf_dir).toPandas()
    want = con.sql(sql).df()
    assert len(want) > 0 or job is trading.top_configs
    assert_same_rows(got, want, keys)


def test_history_export_records_parse_back(spark, sf_dir, con):
    got = market.history_export(spark, sf_dir).toPandas()
    want = con.sql(ref.HISTORY_EXPORT_SQL).df()
    assert len(got) == len(want) > 0
    parse = pd.DataFrame([json.loads(r) for r in got["record"]])
    expect = pd.DataFrame([json.loads(r) for r in want["record"]])
    keys = ["coin", "open_time"]
    parse = parse.sort_values(keys).reset_index(drop=True)
    expect = expect.sort_values(keys).reset_index(drop=True)
    assert list(parse.columns) == ["open_time", "coin", "close_value", "pred_5", "pred_10", "pred_100"]
    assert (parse["open_time"] == expect["open_time"]).all()
    assert parse["open_time"].str.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$").all()
    for c in ["close_value", "pred_5", "pred_10", "pred_100"]:
        x, y = parse[c].astype(float).to_numpy(), expect[c].astype(float).to_numpy()
        assert (np.isclose(x, y, rtol=1e-9) | (np.isnan(x) & np.isnan(y))).all()
