"""Reference SQL for the jobs whose result plain SQL can state.

Each ``*_SQL`` constant is one DuckDB query over the landed tables, registered
as views under their own names (``minute_candles``, ``wallet_fills``, ...),
with the job's default parameters.  Stored times are read as UTC wall-clock
times whatever the session's time zone.  The queries are written independently of
the Spark jobs: dollar bars come from a recursive walk over each coin's
candles, indicators from explicit block self-joins rather than window-frame
arithmetic, and lot exits from a plain range join.  The tests compare every
job with its query.

Shared pieces are plain CTE text, assembled into the constants below.
"""

from __future__ import annotations

# Default bar threshold (quote-asset notional) and the start of exchange history.
_T = "100000"
_HISTORY_START = "TIMESTAMP '2017-08-17 04:00:00'"
_FAR_FUTURE = "TIMESTAMP '2099-01-01 00:00:00'"

_CANDLE_VALUES = ("open_value, high, low, close_value, volume, quote_asset_volume, trades, "
                  "taker_buy_base_asset_volume, taker_buy_quote_asset_volume")

# First landing of every (coin, open_time) wins; equal landing times fall to the smallest values.
_LANDED = f"""
landed AS (
  SELECT coin, timezone('UTC', open_time) AS open_time, {_CANDLE_VALUES}
  FROM (SELECT *, row_number() OVER (PARTITION BY coin, open_time
                                     ORDER BY ingested_at, {_CANDLE_VALUES}) AS landing
        FROM minute_candles)
  WHERE landing = 1)"""


def _walk(source: str, name: str, newest_first: bool = False) -> str:
    """Recursive dollar-bar walk over ``source`` candles: running total, bar number, closes."""
    order = "DESC" if newest_first else "ASC"
    return f"""
{name}_seq AS (
  SELECT coin, open_time, CAST(quote_asset_volume AS DECIMAL(38,8)) AS qv,
         row_number() OVER (PARTITION BY coin ORDER BY open_time {order}) AS rn
  FROM {source}),
{name}(coin, rn, open_time, running, bar_idx, closes) AS (
  SELECT coin, rn, open_time, qv, CAST(0 AS BIGINT), qv > {_T} FROM {name}_seq WHERE rn = 1
  UNION ALL
  SELECT s.coin, s.rn, s.open_time,
         CASE WHEN w.closes THEN s.qv ELSE w.running + s.qv END,
         w.bar_idx + CASE WHEN w.closes THEN 1 ELSE 0 END,
         (CASE WHEN w.closes THEN s.qv ELSE w.running + s.qv END) > {_T}
  FROM {name} w JOIN {name}_seq s ON s.coin = w.coin AND s.rn = w.rn + 1)"""


def _bars(source: str, walk: str, name: str, shared: bool = True,
          newest_first: bool = False) -> str:
    """Complete bars from candles and their walk; a bar is complete when it holds its closer."""
    opener = "max" if newest_first else "min"
    closer = "min" if newest_first else "max"
    first_by = "arg_max" if newest_first else "arg_min"
    last_by = "arg_min" if newest_first else "arg_max"
    second = f"""
  UNION ALL
  SELECT c.*, w.bar_idx + 1 AS idx, FALSE AS is_closer
  FROM {source} c JOIN {walk} w ON w.coin = c.coin AND w.open_time = c.open_time
  WHERE w.closes""" if shared else ""
    return f"""
{name}_members AS (
  SELECT c.*, w.bar_idx AS idx, w.closes AS is_closer
  FROM {source} c JOIN {walk} w ON w.coin = c.coin AND w.open_time = c.open_time{second}),
{name} AS (
  SELECT coin, idx,
         {opener}(open_time) AS open_time,
         {closer}(open_time) AS end_time,
         CAST({first_by}(open_value, open_time) AS DECIMAL(24,8)) AS open_value,
         CAST({last_by}(close_value, open_time) AS DECIMAL(24,8)) AS close_value,
         CAST(max(high) AS DECIMAL(24,8)) AS high,
         CAST(min(low) AS DECIMAL(24,8)) AS low,
         CAST(sum(volume) AS DECIMAL(24,8)) AS volume,
         CAST(sum(trades) AS BIGINT) AS trades,
         CAST(sum(taker_buy_base_asset_volume) AS DECIMAL(24,8)) AS taker_buy_asset_volume
  FROM {name}_members GROUP BY coin, idx HAVING bool_or(is_closer))"""


_BAR_COLS = ("coin, idx, open_time, end_time, open_value, close_value, high, low, volume, "
             "trades, taker_buy_asset_volume")

# Bars of all landed candles.
_ALL_BARS = _LANDED + "," + _walk("landed", "walk") + "," + _bars("landed", "walk", "bars")

# The cut used by the incremental jobs: three quarters through the candle history.
_CUT = """
cut AS (
  SELECT make_timestamp(epoch_us(min(open_time))
                        + (epoch_us(max(open_time)) - epoch_us(min(open_time))) * 3 // 4) AS t
  FROM landed)"""

LANDED_CANDLES_SQL = f"""
WITH {_LANDED}
SELECT coin, open_time, {_CANDLE_VALUES} FROM landed"""

DOLLAR_BARS_SQL = f"""
WITH RECURSIVE {_ALL_BARS}
SELECT {_BAR_COLS} FROM bars"""

DOLLAR_BARS_DISJOINT_SQL = f"""
WITH RECURSIVE {_LANDED}, {_walk("landed", "walk")}, {_bars("landed", "walk", "bars", shared=False)}
SELECT {_BAR_COLS} FROM bars"""

BAR_ASSIGNMENT_SQL = f"""
WITH RECURSIVE {_LANDED}, {_walk("landed", "walk")}
SELECT coin, open_time, bar_idx, closes, CAST(running AS DECIMAL(24,8)) AS running_total
FROM walk"""

# The 1,440 newest candles of every coin, walked newest first.
LATEST_BARS_SQL = f"""
WITH RECURSIVE {_LANDED},
newest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin ORDER BY open_time DESC) AS r FROM landed)
  WHERE r <= 1440),
{_walk("newest", "walk", newest_first=True)},
{_bars("newest", "walk", "bars", newest_first=True)}
SELECT {_BAR_COLS} FROM bars"""

# New bars after storing those of candles before the cut: bars whose closing
# candle lies at or after the cut.
EXTEND_BARS_SQL = f"""
WITH RECURSIVE {_ALL_BARS}, {_CUT},
stored AS (SELECT coin, max(idx) AS last_idx FROM bars, cut WHERE end_time < cut.t GROUP BY coin)
SELECT {", ".join("b." + c.strip() for c in _BAR_COLS.split(","))}
FROM bars b LEFT JOIN stored s ON s.coin = b.coin
WHERE b.idx > coalesce(s.last_idx, -1)"""

HIGH_WATER_MARKS_SQL = f"""
WITH RECURSIVE {_ALL_BARS},
lastc AS (SELECT coin, max(open_time) AS last_open_time FROM landed GROUP BY coin),
lastb AS (SELECT coin, max(idx) AS last_idx, arg_max(end_time, idx) AS last_end_time
          FROM bars GROUP BY coin)
SELECT s.coin, c.last_open_time, b.last_idx, b.last_end_time
FROM symbols s LEFT JOIN lastc c ON c.coin = s.coin LEFT JOIN lastb b ON b.coin = s.coin"""

# ``now`` defaults to the latest landing time of any candle.
PENDING_RANGES_SQL = f"""
WITH {_LANDED},
now AS (SELECT timezone('UTC', max(ingested_at)) AS t FROM minute_candles),
lastc AS (SELECT coin, max(open_time) AS last_open_time FROM landed GROUP BY coin)
SELECT s.coin,
       coalesce(c.last_open_time - INTERVAL 1 MINUTE, {_HISTORY_START}) AS range_start,
       now.t - INTERVAL 1 MINUTE AS range_end
FROM symbols s CROSS JOIN now LEFT JOIN lastc c ON c.coin = s.coin"""

BACKFILL_PAGES_SQL = f"""
WITH RECURSIVE {_LANDED},
now AS (SELECT timezone('UTC', max(ingested_at)) AS t FROM minute_candles),
lastc AS (SELECT coin, max(open_time) AS last_open_time FROM landed GROUP BY coin),
ranges AS (
  SELECT s.coin,
         coalesce(c.last_open_time - INTERVAL 1 MINUTE, {_HISTORY_START}) AS range_start,
         now.t - INTERVAL 1 MINUTE AS range_end
  FROM symbols s CROSS JOIN now LEFT JOIN lastc c ON c.coin = s.coin),
minutes AS (
  SELECT coin, range_start,
         epoch_us(range_end) // 60000000 - epoch_us(range_start) // 60000000 + 1 AS n_minutes
  FROM ranges WHERE range_start <= range_end),
chunks AS (
  SELECT coin, range_start, n_minutes, c.chunk_no,
         least(7200, n_minutes - c.chunk_no * 7200) AS chunk_minutes
  FROM minutes, LATERAL (SELECT unnest(range(0, CAST((n_minutes + 7199) // 7200 AS BIGINT))) AS chunk_no) c),
pages AS (
  SELECT coin, range_start, chunk_no, chunk_minutes, p.page_no,
         least(1000, chunk_minutes - p.page_no * 1000) AS page_minutes
  FROM chunks, LATERAL (SELECT unnest(range(0, CAST((chunk_minutes + 999) // 1000 AS BIGINT))) AS page_no) p)
SELECT coin, CAST(chunk_no AS BIGINT) AS chunk_no, CAST(page_no AS BIGINT) AS page_no,
       range_start + to_minutes(CAST(chunk_no * 7200 + page_no * 1000 AS BIGINT)) AS page_start,
       range_start + to_minutes(CAST(chunk_no * 7200 + page_no * 1000 + page_minutes - 1 AS BIGINT))
         AS page_end
FROM pages"""

TIME_SLICE_SQL = f"""
WITH {_LANDED}
SELECT coin, open_time, {_CANDLE_VALUES} FROM landed
WHERE open_time BETWEEN {_HISTORY_START} AND {_FAR_FUTURE}
ORDER BY open_time, coin"""

# The 100 newest candles of every coin.
LAST_N_CANDLES_SQL = f"""
WITH {_LANDED}
SELECT * FROM (
  SELECT coin, open_time, {_CANDLE_VALUES},
         CAST(row_number() OVER (PARTITION BY coin ORDER BY open_time DESC) AS INTEGER) AS rank_desc
  FROM landed)
WHERE rank_desc <= 100"""

CANDLES_FROM_TICKS_SQL = """
WITH ticks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id) AS copy FROM trade_ticks)
  WHERE copy = 1),
timed AS (SELECT *, date_trunc('minute', timezone('UTC', ts)) AS open_time,
                 price * qty AS notional, coalesce(taker_buy, FALSE) AS taker FROM ticks)
SELECT coin, open_time,
       CAST(arg_min(price, (ts, trade_id)) AS DECIMAL(24,8)) AS open_value,
       CAST(max(price) AS DECIMAL(24,8)) AS high,
       CAST(min(price) AS DECIMAL(24,8)) AS low,
       CAST(arg_max(price, (ts, trade_id)) AS DECIMAL(24,8)) AS close_value,
       CAST(sum(qty) AS DECIMAL(24,8)) AS volume,
       CAST(sum(notional) AS DECIMAL(24,8)) AS quote_asset_volume,
       CAST(count(DISTINCT trade_id) AS BIGINT) AS trades,
       CAST(coalesce(sum(qty) FILTER (WHERE taker), 0) AS DECIMAL(24,8))
         AS taker_buy_base_asset_volume,
       CAST(coalesce(sum(notional) FILTER (WHERE taker), 0) AS DECIMAL(24,8))
         AS taker_buy_quote_asset_volume
FROM timed GROUP BY coin, open_time"""


# ---------------------------------------------------------------- features

_FEATURE_NAMES = [
    "high_low_swing", "price_swing",
    "close_mdev_20", "close_mdev_100", "close_oscillator",
    "volume_mdev_20", "volume_mdev_100", "volume_oscillator",
    "trades_mdev_20", "trades_mdev_100", "trades_oscillator",
    "tbav_mdev_20", "tbav_mdev_100", "tbav_oscillator",
    "rsi", "cci", "bb_band_range", "bb_up_mdev", "bb_lo_mdev",
    "stoch", "aroon_up", "aroon_down",
]


def _indicators(targets_where: str) -> str:
    """Block statistics and every indicator for the (coin, a, i) rows chosen by ``targets_where``.

    ``targets_where`` filters bars ``b`` joined to their coin's bar count ``c.n``
    and the horizon ``h.a``.  Block k of row i is bars i-(k+1)a .. i-ka-1.
    """
    return f"""
hz(a) AS (VALUES (5), (10), (100)),
counts AS (SELECT coin, count(*) AS n FROM bars GROUP BY coin),
targets AS (
  SELECT b.coin, h.a, b.idx AS i, b.open_time, b.close_value
  FROM bars b JOIN counts c ON c.coin = b.coin CROSS JOIN hz h
  WHERE {targets_where}),
kk AS (SELECT range AS k FROM range(0, 21)),
needed AS (SELECT DISTINCT t.coin, t.a, t.i - kk.k * t.a AS j FROM targets t CROSS JOIN kk),
blk AS (
  SELECT n.coin, n.a, n.j,
         max(p.high) AS hi, min(p.low) AS lo, sum(p.close_value) AS sc,
         min(p.close_value) AS minc, max(p.close_value) AS maxc,
         sum(p.volume) AS sv, sum(p.trades) AS st, avg(CAST(p.taker_buy_asset_volume AS DOUBLE)) AS tbav
  FROM needed n JOIN bars p ON p.coin = n.coin AND p.idx BETWEEN n.j - n.a AND n.j - 1
  GROUP BY n.coin, n.a, n.j),
per_k AS (
  SELECT t.coin, t.a, t.i, kk.k, b.sc, b.minc, b.maxc,
         (CAST(b.sc AS DOUBLE) / t.a + CAST(b.hi AS DOUBLE) + CAST(b.lo AS DOUBLE)) / 3 AS tp
  FROM targets t CROSS JOIN kk
  JOIN blk b ON b.coin = t.coin AND b.a = t.a AND b.j = t.i - kk.k * t.a),
block0 AS (
  SELECT t.coin, t.a, t.i, b.hi AS block_high, b.lo AS block_low,
         po.open_value AS block_open, pc.close_value AS block_close,
         b.sv AS block_volume, b.st AS block_trades, b.tbav AS block_tbav, b.sc AS sc0
  FROM targets t
  JOIN blk b ON b.coin = t.coin AND b.a = t.a AND b.j = t.i
  JOIN bars po ON po.coin = t.coin AND po.idx = t.i - t.a
  JOIN bars pc ON pc.coin = t.coin AND pc.idx = t.i - 1),
ma AS (
  SELECT t.coin, t.a, t.i,
         CAST(sum(p.close_value) FILTER (WHERE p.idx >= t.i - 20 * t.a) AS DOUBLE) / 20 AS ma_close_20,
         CAST(sum(p.close_value) AS DOUBLE) / 100 AS ma_close_100,
         CAST(sum(p.volume) FILTER (WHERE p.idx >= t.i - 20 * t.a) AS DOUBLE) / 20 AS ma_volume_20,
         CAST(sum(p.volume) AS DOUBLE) / 100 AS ma_volume_100,
         CAST(sum(p.trades) FILTER (WHERE p.idx >= t.i - 20 * t.a) AS DOUBLE) / 20 AS ma_trades_20,
         CAST(sum(p.trades) AS DOUBLE) / 100 AS ma_trades_100,
         CAST(sum(p.taker_buy_asset_volume) FILTER (WHERE p.idx >= t.i - 20 * t.a) AS DOUBLE) / 20
           AS ma_tbav_20,
         CAST(sum(p.taker_buy_asset_volume) AS DOUBLE) / 100 AS ma_tbav_100
  FROM targets t JOIN bars p ON p.coin = t.coin AND p.idx BETWEEN t.i - 100 * t.a AND t.i - 1
  GROUP BY t.coin, t.a, t.i),
rsi_d AS (
  SELECT coin, a, i, k, sc - lead(sc) OVER (PARTITION BY coin, a, i ORDER BY k) AS d FROM per_k),
rsi AS (
  SELECT coin, a, i,
         100 * CAST(sum(greatest(d, 0)) AS DOUBLE) / CAST(nullif(sum(abs(d)), 0) AS DOUBLE) AS rsi
  FROM rsi_d WHERE k BETWEEN 1 AND 13 GROUP BY coin, a, i),
bb AS (
  SELECT coin, a, i, avg(tp) AS bb_mid, stddev_samp(tp) AS bb_sd
  FROM per_k WHERE k BETWEEN 1 AND 14 GROUP BY coin, a, i),
cci AS (
  SELECT p.coin, p.a, p.i,
         CASE WHEN max(p.tp) = min(p.tp) THEN NULL
              ELSE (any_value(t2.tp) - avg(p.tp)) / (0.015 * stddev_samp(p.tp)) END AS cci
  FROM per_k p JOIN per_k t2 ON t2.coin = p.coin AND t2.a = p.a AND t2.i = p.i AND t2.k = 2
  WHERE p.k BETWEEN 3 AND 20 GROUP BY p.coin, p.a, p.i),
stoch AS (
  SELECT p.coin, p.a, p.i,
         (CAST(any_value(b0.sc0) AS DOUBLE) / p.a - CAST(min(p.minc) AS DOUBLE))
           / CAST(nullif(max(p.maxc) - min(p.minc), 0) AS DOUBLE) AS stoch
  FROM per_k p JOIN block0 b0 ON b0.coin = p.coin AND b0.a = p.a AND b0.i = p.i
  WHERE p.k BETWEEN 1 AND 19 GROUP BY p.coin, p.a, p.i),
aroon_ext AS (
  SELECT coin, a, i, max(sc) AS top, min(sc) AS bottom FROM per_k
  WHERE k BETWEEN 2 AND 20 GROUP BY coin, a, i),
aroon AS (
  SELECT p.coin, p.a, p.i,
         100.0 * (20 - (max(p.k) FILTER (WHERE p.sc = e.top) - 2)) / 20 AS aroon_up,
         CASE WHEN any_value(e.bottom) >= 9999 * p.a THEN 5.0
              ELSE 100.0 * (20 - (max(p.k) FILTER (WHERE p.sc = e.bottom) - 2)) / 20 END AS aroon_down
  FROM per_k p JOIN aroon_ext e ON e.coin = p.coin AND e.a = p.a AND e.i = p.i
  WHERE p.k BETWEEN 2 AND 20 GROUP BY p.coin, p.a, p.i),
fwd AS (
  SELECT t.coin, t.a, t.i,
         CAST(f.close_value AS DOUBLE) / CAST(nullif(t.close_value, 0) AS DOUBLE) - 1 AS prediction
  FROM targets t LEFT JOIN bars f ON f.coin = t.coin AND f.idx = t.i + t.a),
feat AS (
  SELECT t.coin, CAST(t.a AS INTEGER) AS aggregation, t.i AS idx, t.open_time, t.close_value,
         CAST(b0.block_high - b0.block_low AS DOUBLE) / CAST(nullif(b0.block_low, 0) AS DOUBLE)
           AS high_low_swing,
         CAST(b0.block_close - b0.block_open AS DOUBLE) / CAST(nullif(b0.block_open, 0) AS DOUBLE)
           AS price_swing,
         abs(CAST(b0.block_close AS DOUBLE) - ma.ma_close_20) / nullif(ma.ma_close_20, 0) AS close_mdev_20,
         abs(CAST(b0.block_close AS DOUBLE) - ma.ma_close_100) / nullif(ma.ma_close_100, 0)
           AS close_mdev_100,
         ma.ma_close_100 / nullif(ma.ma_close_20, 0) AS close_oscillator,
         abs(CAST(b0.block_volume AS DOUBLE) - ma.ma_volume_20) / nullif(ma.ma_volume_20, 0)
           AS volume_mdev_20,
         abs(CAST(b0.block_volume AS DOUBLE) - ma.ma_volume_100) / nullif(ma.ma_volume_100, 0)
           AS volume_mdev_100,
         ma.ma_volume_100 / nullif(ma.ma_volume_20, 0) AS volume_oscillator,
         abs(CAST(b0.block_trades AS DOUBLE) - ma.ma_trades_20) / nullif(ma.ma_trades_20, 0)
           AS trades_mdev_20,
         abs(CAST(b0.block_trades AS DOUBLE) - ma.ma_trades_100) / nullif(ma.ma_trades_100, 0)
           AS trades_mdev_100,
         ma.ma_trades_100 / nullif(ma.ma_trades_20, 0) AS trades_oscillator,
         abs(b0.block_tbav - ma.ma_tbav_20) / nullif(ma.ma_tbav_20, 0) AS tbav_mdev_20,
         abs(b0.block_tbav - ma.ma_tbav_100) / nullif(ma.ma_tbav_100, 0) AS tbav_mdev_100,
         ma.ma_tbav_100 / nullif(ma.ma_tbav_20, 0) AS tbav_oscillator,
         rsi.rsi, cci.cci,
         abs(-4 * bb.bb_sd) / nullif(bb.bb_mid, 0) AS bb_band_range,
         abs(bb.bb_mid + 2 * bb.bb_sd - CAST(b0.block_close AS DOUBLE))
           / CAST(nullif(b0.block_close, 0) AS DOUBLE) AS bb_up_mdev,
         abs(bb.bb_mid - 2 * bb.bb_sd - CAST(b0.block_close AS DOUBLE))
           / CAST(nullif(b0.block_close, 0) AS DOUBLE) AS bb_lo_mdev,
         stoch.stoch, aroon.aroon_up, aroon.aroon_down, fwd.prediction
  FROM targets t
  JOIN block0 b0 USING (coin, a, i) JOIN ma USING (coin, a, i) JOIN rsi USING (coin, a, i)
  JOIN bb USING (coin, a, i) JOIN cci USING (coin, a, i) JOIN stoch USING (coin, a, i)
  JOIN aroon USING (coin, a, i) JOIN fwd USING (coin, a, i))"""


# Rows of the labelled feature table: 100a <= i <= N-a-1.
_LABELLED = "b.idx >= 100 * h.a AND b.idx <= c.n - h.a - 1"
_FEATURES = _ALL_BARS + "," + _indicators(_LABELLED)
_KEYS = "coin, aggregation, idx"

FEATURE_TABLE_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, open_time, close_value, {", ".join(_FEATURE_NAMES)}, prediction FROM feat"""

BLOCK_STATS_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT coin, CAST(a AS INTEGER) AS aggregation, i AS idx,
       CAST(block_high AS DECIMAL(24,8)) AS block_high, CAST(block_low AS DECIMAL(24,8)) AS block_low,
       CAST(block_open AS DECIMAL(24,8)) AS block_open,
       CAST(block_close AS DECIMAL(24,8)) AS block_close,
       CAST(block_volume AS DECIMAL(24,8)) AS block_volume,
       CAST(block_trades AS BIGINT) AS block_trades, block_tbav
FROM block0"""

PRICE_SWINGS_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, high_low_swing, price_swing FROM feat"""

MOVING_AVERAGES_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT coin, CAST(a AS INTEGER) AS aggregation, i AS idx,
       ma_close_20, ma_close_100, ma_volume_20, ma_volume_100,
       ma_trades_20, ma_trades_100, ma_tbav_20, ma_tbav_100
FROM ma"""

FORWARD_RETURN_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, open_time, close_value, prediction FROM feat"""

MA_DEVIATIONS_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, close_mdev_20, close_mdev_100, volume_mdev_20, volume_mdev_100,
       trades_mdev_20, trades_mdev_100, tbav_mdev_20, tbav_mdev_100
FROM feat"""

MA_OSCILLATORS_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, close_oscillator, volume_oscillator, trades_oscillator, tbav_oscillator FROM feat"""

RSI_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, rsi FROM feat"""

TYPICAL_PRICES_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT coin, CAST(a AS INTEGER) AS aggregation, i AS idx,
       {", ".join(f"any_value(tp) FILTER (WHERE k = {k}) AS tp_{k}" for k in range(21))}
FROM per_k GROUP BY coin, a, i"""

BOLLINGER_BANDS_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT coin, CAST(a AS INTEGER) AS aggregation, i AS idx,
       bb_mid, bb_mid + 2 * bb_sd AS bb_up, bb_mid - 2 * bb_sd AS bb_lo
FROM bb"""

BOLLINGER_FEATURES_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, bb_band_range, bb_up_mdev, bb_lo_mdev FROM feat"""

CCI_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, cci FROM feat"""

STOCHASTIC_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, stoch FROM feat"""

AROON_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT {_KEYS}, aroon_up, aroon_down FROM feat"""

# Newest bar of each coin, for every horizon it has enough history for.
LATEST_FEATURES_SQL = f"""
WITH RECURSIVE {_ALL_BARS}, {_indicators("b.idx = c.n - 1 AND b.idx >= 100 * h.a")}
SELECT {_KEYS}, open_time, close_value, {", ".join(_FEATURE_NAMES)} FROM feat"""

# Stored features are those of the bars closed before the cut: N_cut bars, so
# the last stored row of horizon a is N_cut - a - 1 when that reaches 100a.
_STORED = f"""
{_CUT},
stored_n AS (SELECT b.coin, count(*) AS n FROM bars b, cut WHERE b.end_time < cut.t GROUP BY b.coin),
stored AS (
  SELECT s.coin, CAST(h.a AS INTEGER) AS aggregation,
         CASE WHEN s.n - h.a - 1 >= 100 * h.a THEN s.n - h.a - 1 END AS last_idx
  FROM stored_n s CROSS JOIN hz h)"""

FEATURE_RESUME_POINTS_SQL = f"""
WITH RECURSIVE {_FEATURES}, {_STORED}
SELECT c.coin, CAST(h.a AS INTEGER) AS aggregation, s.last_idx,
       CAST(CASE WHEN s.last_idx IS NULL THEN 0 ELSE greatest(0, s.last_idx + 1 - 100 * h.a) END AS BIGINT)
         AS start_idx,
       c.n - 1 AS last_bar_idx
FROM counts c CROSS JOIN hz h
LEFT JOIN stored s ON s.coin = c.coin AND s.aggregation = h.a"""

EXTEND_FEATURES_SQL = f"""
WITH RECURSIVE {_FEATURES}, {_STORED}
SELECT f.coin, f.aggregation, f.idx, f.open_time, f.close_value,
       {", ".join("f." + n for n in _FEATURE_NAMES)}, f.prediction
FROM feat f LEFT JOIN stored s ON s.coin = f.coin AND s.aggregation = f.aggregation
WHERE f.idx > coalesce(s.last_idx, -1)"""

_LABELS = f"""
labels AS (
  SELECT f5.coin, f5.idx, f5.open_time, f5.close_value, f5.prediction AS pred_5,
         f10.prediction AS pred_10, f100.prediction AS pred_100
  FROM feat f5
  LEFT JOIN feat f10 ON f10.coin = f5.coin AND f10.idx = f5.idx AND f10.aggregation = 10
  LEFT JOIN feat f100 ON f100.coin = f5.coin AND f100.idx = f5.idx AND f100.aggregation = 100
  WHERE f5.aggregation = 5)"""

LABEL_MATRIX_SQL = f"""
WITH RECURSIVE {_FEATURES}, {_LABELS}
SELECT coin, idx, open_time, close_value, pred_5, pred_10, pred_100 FROM labels"""

# Horizon 5, all coins, the whole default period.
TRAINING_SET_SQL = f"""
WITH RECURSIVE {_FEATURES}
SELECT open_time, close_value, {", ".join(_FEATURE_NAMES)}, prediction FROM feat
WHERE aggregation = 5 AND open_time BETWEEN {_HISTORY_START} AND {_FAR_FUTURE}
ORDER BY open_time"""

TRAINING_SNAPSHOT_SQL = TRAINING_SET_SQL

_MODEL_INPUTS = ["close_value"] + _FEATURE_NAMES

_COMPLETE = f"""
complete AS (
  SELECT * FROM feat
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _MODEL_INPUTS + ["prediction"])})"""

MINMAX_RANGES_SQL = f"""
WITH RECURSIVE {_FEATURES}, {_COMPLETE}
{" UNION ALL ".join(
    f"SELECT aggregation, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM complete GROUP BY aggregation"
    for c in _MODEL_INPUTS + ["prediction"])}"""

MINMAX_SCALE_SQL = f"""
WITH RECURSIVE {_FEATURES}, {_COMPLETE},
ranges AS (
  SELECT aggregation,
         {", ".join(f"CAST(min({c}) AS DOUBLE) AS lo_{c}, CAST(max({c}) AS DOUBLE) AS hi_{c}"
                    for c in _MODEL_INPUTS + ["prediction"])}
  FROM complete GROUP BY aggregation)
SELECT f.coin, f.aggregation, f.idx,
       {", ".join(f"CASE WHEN r.hi_{c} = r.lo_{c} THEN 0.0 ELSE (CAST(f.{c} AS DOUBLE) - r.lo_{c})"
                  f" / (r.hi_{c} - r.lo_{c}) END AS {c}"
                  for c in _MODEL_INPUTS + ["prediction"])}
FROM complete f JOIN ranges r ON r.aggregation = f.aggregation"""

HISTORY_EXPORT_SQL = f"""
WITH RECURSIVE {_FEATURES}, {_LABELS}
SELECT coin, idx,
       to_json({{'open_time': strftime(open_time, '%Y-%m-%dT%H:%M:%SZ'), 'coin': coin,
                'close_value': CAST(close_value AS DOUBLE), 'pred_5': pred_5,
                'pred_10': pred_10, 'pred_100': pred_100}}) AS record
FROM labels"""


# ---------------------------------------------------------------- ledger

# Accepted fills: one row per fill_id, side normalised, no null or negative qty.
_FILLS = """
fills AS (
  SELECT fill_id, account, coin, timezone('UTC', ts) AS ts, seq, upper(trim(side)) AS side,
         price, qty, lot_price
  FROM (SELECT *, row_number() OVER (PARTITION BY fill_id) AS copy FROM wallet_fills)
  WHERE copy = 1 AND upper(trim(side)) IN ('BUY', 'SELL') AND qty IS NOT NULL AND qty >= 0),
ledger AS (
  SELECT *, 1000 + sum(flow) OVER (PARTITION BY account ORDER BY ts, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash
  FROM (SELECT *, CASE WHEN side = 'BUY' THEN -CAST(price AS DOUBLE) * qty * 1.001
                       ELSE CAST(price AS DOUBLE) * qty * 0.999 END AS flow
        FROM fills))"""

# Valid marks: no null or negative price, exact repeats once.
_MARKS = """
marks AS (
  SELECT DISTINCT coin, timezone('UTC', ts) AS ts, price FROM price_marks
  WHERE price IS NOT NULL AND price >= 0)"""

CASH_LEDGER_SQL = f"""
WITH {_FILLS}
SELECT fill_id, account, ts, seq, side, flow, cash, side = 'BUY' AND cash <= 0 AS overdrawn
FROM ledger"""

_OPEN_LOTS = """
open_lots AS (
  SELECT b.account, b.coin, b.lot_price, sum(b.qty) AS qty
  FROM held b
  WHERE b.side = 'BUY' AND NOT EXISTS (
    SELECT 1 FROM held s
    WHERE s.side = 'SELL' AND s.account = b.account AND s.coin = b.coin
      AND s.lot_price = b.lot_price AND (s.ts > b.ts OR (s.ts = b.ts AND s.seq > b.seq)))
  GROUP BY b.account, b.coin, b.lot_price
  HAVING sum(b.qty) > 0)"""

OPEN_POSITIONS_SQL = f"""
WITH {_FILLS}, held AS (SELECT * FROM fills), {_OPEN_LOTS}
SELECT account, coin, CAST(lot_price AS DECIMAL(24,8)) AS lot_price, qty FROM open_lots"""

ASOF_PRICE_SQL = f"""
WITH {_FILLS}, {_MARKS},
latest AS (
  SELECT f.fill_id, max(m.ts) AS mark_ts
  FROM fills f LEFT JOIN marks m ON m.coin = f.coin AND m.ts <= f.ts GROUP BY f.fill_id)
SELECT f.fill_id, f.coin, f.ts, l.mark_ts,
       (SELECT CAST(max(m.price) AS DECIMAL(24,8)) FROM marks m
        WHERE m.coin = f.coin AND m.ts = l.mark_ts) AS mark_price
FROM fills f JOIN latest l ON l.fill_id = f.fill_id"""

# ``at`` defaults to the latest fill time in the table.
NET_WORTH_SQL = f"""
WITH {_FILLS}, {_MARKS},
at_time AS (SELECT timezone('UTC', max(ts)) AS t FROM wallet_fills),
held AS (SELECT f.* FROM fills f, at_time WHERE f.ts <= at_time.t),
{_OPEN_LOTS},
cash AS (SELECT account, arg_max(cash, (ts, seq)) AS cash FROM ledger, at_time WHERE ts <= at_time.t
         GROUP BY account),
mark_at AS (
  SELECT m.coin, arg_max(m.price, (m.ts, m.price)) AS price
  FROM marks m, at_time WHERE m.ts <= at_time.t GROUP BY m.coin),
fill_at AS (SELECT account, coin, arg_max(price, (ts, seq)) AS price FROM held GROUP BY account, coin),
value AS (
  SELECT o.account,
         sum(o.qty * CAST(coalesce(m.price, f.price) AS DOUBLE)) AS position_value
  FROM open_lots o LEFT JOIN mark_at m ON m.coin = o.coin
  LEFT JOIN fill_at f ON f.account = o.account AND f.coin = o.coin
  GROUP BY o.account)
SELECT c.account, c.cash, coalesce(v.position_value, 0.0) AS position_value,
       c.cash + coalesce(v.position_value, 0.0) AS net_worth
FROM cash c LEFT JOIN value v ON v.account = c.account"""


# ---------------------------------------------------------------- rules

# Signals on pred_5 of the realised-label matrix, every configuration.
_SIGNALS = """
signals AS (
  SELECT c.config_id, l.coin, l.idx, l.open_time, l.close_value AS price, l.pred_5 AS pred,
         CASE WHEN l.pred_5 >= c.buy_thr THEN 'BUY' WHEN l.pred_5 < c.sell_thr THEN 'SELL'
              ELSE 'HOLD' END AS signal,
         c.min_profit, c.max_loss, c.position_sizing
  FROM labels l CROSS JOIN rule_configs c
  WHERE l.pred_5 IS NOT NULL)"""

_LOTS = """
exits AS (
  SELECT e.config_id, e.coin, e.idx AS entry_idx, min(x.idx) AS exit_idx
  FROM signals e JOIN signals x
    ON x.config_id = e.config_id AND x.coin = e.coin AND x.idx >= e.idx
   AND ((x.signal = 'SELL' AND CAST(x.price AS DOUBLE) / CAST(e.price AS DOUBLE) - 1 < e.max_loss)
        OR CAST(x.price AS DOUBLE) / CAST(e.price AS DOUBLE) - 1 > e.min_profit)
  WHERE e.signal = 'BUY'
  GROUP BY e.config_id, e.coin, e.idx),
lots AS (
  SELECT e.config_id, e.coin, e.idx AS entry_idx, e.open_time AS entry_time, e.price AS entry_price,
         x.idx AS exit_idx, x.open_time AS exit_time, x.price AS exit_price,
         CASE WHEN x.idx IS NULL THEN NULL
              WHEN x.signal = 'SELL'
                   AND CAST(x.price AS DOUBLE) / CAST(e.price AS DOUBLE) - 1 < e.max_loss THEN 'stop'
              ELSE 'profit' END AS exit_type,
         e.position_sizing * 1000 / CAST(e.price AS DOUBLE) AS qty
  FROM signals e
  LEFT JOIN exits q ON q.config_id = e.config_id AND q.coin = e.coin AND q.entry_idx = e.idx
  LEFT JOIN signals x ON x.config_id = e.config_id AND x.coin = e.coin AND x.idx = q.exit_idx
  WHERE e.signal = 'BUY')"""

_RULE_BASE = f"{_FEATURES}, {_LABELS}, {_SIGNALS}"

TRADE_SIGNALS_SQL = f"""
WITH RECURSIVE {_RULE_BASE}
SELECT config_id, coin, idx, open_time, price, pred, signal FROM signals"""

LOT_EXITS_SQL = f"""
WITH RECURSIVE {_RULE_BASE}, {_LOTS}
SELECT config_id, coin, entry_idx, entry_time, entry_price, exit_idx, exit_time, exit_price, exit_type
FROM lots"""

_FILLS_OF_LOTS = """
legs AS (
  SELECT config_id AS account, coin, entry_idx, entry_time AS ts, 'BUY' AS side, 0 AS side_rank,
         entry_price AS price, qty, entry_price AS lot_price
  FROM lots WHERE qty >= 0
  UNION ALL
  SELECT config_id, coin, entry_idx, exit_time, 'SELL', 1, exit_price, qty, entry_price
  FROM lots WHERE qty >= 0 AND exit_idx IS NOT NULL),
sim_fills AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY ts, side_rank, coin, entry_idx) AS seq
  FROM legs)"""

LOT_FILLS_SQL = f"""
WITH RECURSIVE {_RULE_BASE}, {_LOTS}, {_FILLS_OF_LOTS}
SELECT account, coin, entry_idx, ts, CAST(seq AS BIGINT) AS seq, side, price, qty, lot_price
FROM sim_fills"""

# Booking of the simulated fills: cash in seq order, open lots at the coin's last close.
_BOOKED = """
booked AS (
  SELECT *, 1000 + sum(flow) OVER (PARTITION BY account ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash
  FROM (SELECT *, CASE WHEN side = 'BUY' THEN -CAST(price AS DOUBLE) * qty * 1.001
                       ELSE CAST(price AS DOUBLE) * qty * 0.999 END AS flow FROM sim_fills)),
last_close AS (SELECT coin, arg_max(close_value, idx) AS close_value FROM labels GROUP BY coin),
lot_book AS (
  SELECT l.config_id, l.coin, l.exit_idx IS NULL AS is_open,
         l.qty * CAST(l.entry_price AS DOUBLE) * 1.001 AS cost,
         CASE WHEN l.exit_idx IS NULL THEN 0.0
              ELSE l.qty * CAST(l.exit_price AS DOUBLE) * 0.999 END AS proceeds,
         CASE WHEN l.exit_idx IS NULL THEN l.qty * CAST(c.close_value AS DOUBLE)
              ELSE 0.0 END AS open_value
  FROM lots l JOIN last_close c ON c.coin = l.coin WHERE l.qty >= 0)"""

_SWEEP = """
sweep AS (
  SELECT r.config_id,
         1000 + coalesce(f.flows, 0.0) + coalesce(b.open_value, 0.0) AS net_worth,
         CAST(coalesce(b.n_lots, 0) AS BIGINT) AS n_lots,
         CAST(coalesce(b.n_open, 0) AS BIGINT) AS n_open,
         coalesce(f.overdrawn, FALSE) AS overdrawn
  FROM rule_configs r
  LEFT JOIN (SELECT account, sum(flow) AS flows, bool_or(side = 'BUY' AND cash <= 0) AS overdrawn
             FROM booked GROUP BY account) f ON f.account = r.config_id
  LEFT JOIN (SELECT config_id, count(*) AS n_lots, count(*) FILTER (WHERE is_open) AS n_open,
                    sum(open_value) AS open_value
             FROM lot_book GROUP BY config_id) b ON b.config_id = r.config_id)"""

PARAMETER_SWEEP_SQL = f"""
WITH RECURSIVE {_RULE_BASE}, {_LOTS}, {_FILLS_OF_LOTS}, {_BOOKED}, {_SWEEP}
SELECT config_id, net_worth, n_lots, n_open, overdrawn FROM sweep"""

# Configuration 1, broken down by coin.
SINGLE_RUN_BACKTEST_SQL = f"""
WITH RECURSIVE {_RULE_BASE}, {_LOTS}, {_FILLS_OF_LOTS}, {_BOOKED}
SELECT CAST(1 AS BIGINT) AS config_id, c.coin,
       CAST(count(b.coin) AS BIGINT) AS n_lots,
       CAST(count(b.coin) FILTER (WHERE NOT b.is_open) AS BIGINT) AS n_closed,
       coalesce(sum(b.proceeds - b.cost) FILTER (WHERE NOT b.is_open), 0.0) AS realised_pnl,
       coalesce(sum(b.open_value), 0.0) AS open_value,
       coalesce(sum(b.cost) FILTER (WHERE b.is_open), 0.0) AS open_cost
FROM (SELECT DISTINCT coin FROM labels) c
LEFT JOIN lot_book b ON b.coin = c.coin AND b.config_id = 1
GROUP BY c.coin"""

TOP_CONFIGS_SQL = f"""
WITH RECURSIVE {_RULE_BASE}, {_LOTS}, {_FILLS_OF_LOTS}, {_BOOKED}, {_SWEEP}
SELECT CAST(row_number() OVER (ORDER BY s.net_worth DESC, s.config_id) AS INTEGER) AS rank,
       s.config_id, s.net_worth, r.buy_thr, r.sell_thr, r.min_profit, r.max_loss, r.position_sizing
FROM sweep s JOIN rule_configs r ON r.config_id = s.config_id
ORDER BY rank LIMIT 2"""


# ---------------------------------------------------------------- ingest

# Exchange responses: a body must parse as a JSON array; each element is a
# positional kline row that needs at least 11 fields, none of the used ones
# null or unreadable.  The earliest fetch (then the lowest page_id) of a key
# wins, and keys already in the candle store are skipped.
INGEST_KLINE_PAGES_SQL = f"""
WITH {_LANDED},
bodies AS (
  SELECT page_id, coin, timezone('UTC', fetched_at) AS fetched_at, TRY_CAST(body AS JSON) AS j
  FROM kline_pages),
elements AS (
  SELECT page_id, coin, fetched_at, unnest(json_extract(j, '$[*]')) AS r
  FROM bodies WHERE json_type(j) = 'ARRAY'),
fields AS (
  SELECT page_id, coin, fetched_at, json_array_length(r) AS n,
         json_extract_string(r, '$[0]') AS f0, json_extract_string(r, '$[1]') AS f1,
         json_extract_string(r, '$[2]') AS f2, json_extract_string(r, '$[3]') AS f3,
         json_extract_string(r, '$[4]') AS f4, json_extract_string(r, '$[5]') AS f5,
         json_extract_string(r, '$[7]') AS f7, json_extract_string(r, '$[8]') AS f8,
         json_extract_string(r, '$[9]') AS f9, json_extract_string(r, '$[10]') AS f10
  FROM elements),
typed AS (
  SELECT page_id, coin, fetched_at, n,
         make_timestamp(TRY_CAST(f0 AS BIGINT) * 1000) AS open_time,
         TRY_CAST(f1 AS DECIMAL(24,8)) AS open_value, TRY_CAST(f2 AS DECIMAL(24,8)) AS high,
         TRY_CAST(f3 AS DECIMAL(24,8)) AS low, TRY_CAST(f4 AS DECIMAL(24,8)) AS close_value,
         TRY_CAST(f5 AS DECIMAL(24,8)) AS volume, TRY_CAST(f7 AS DECIMAL(24,8)) AS quote_asset_volume,
         TRY_CAST(f8 AS BIGINT) AS trades, TRY_CAST(f9 AS DECIMAL(24,8)) AS taker_buy_base_asset_volume,
         TRY_CAST(f10 AS DECIMAL(24,8)) AS taker_buy_quote_asset_volume
  FROM fields),
accepted AS (
  SELECT * FROM typed
  WHERE n >= 11 AND open_time IS NOT NULL AND open_value IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close_value IS NOT NULL AND volume IS NOT NULL
    AND quote_asset_volume IS NOT NULL AND trades IS NOT NULL
    AND taker_buy_base_asset_volume IS NOT NULL AND taker_buy_quote_asset_volume IS NOT NULL),
first_fetch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, open_time ORDER BY fetched_at, page_id) AS rank
    FROM accepted)
  WHERE rank = 1)
SELECT f.coin, f.open_time, {", ".join("f." + c.strip() for c in _CANDLE_VALUES.split(","))}
FROM first_fetch f
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.coin = f.coin AND l.open_time = f.open_time)"""

# Streams: once all input is processed, each stream's table equals its batch job.
STREAM_CANDLES_SQL = INGEST_KLINE_PAGES_SQL
STREAM_TICK_CANDLES_SQL = CANDLES_FROM_TICKS_SQL
STREAM_BARS_SQL = DOLLAR_BARS_SQL
STREAM_FEATURES_SQL = FEATURE_TABLE_SQL
