"""Multi-horizon indicators over dollar bars.

For horizon ``a`` and bar ``i``, *block k* is bars ``i-(k+1)a .. i-ka-1``; block
0 is the ``a`` bars before ``i`` and bar ``i`` itself is in no block.  All
indicators are built from block-0 statistics of each row and their lags: block
k of row ``i`` is block 0 of row ``i - k*a``, so ``m_k = lag(m_0, k*a)``.

Partitioning.  Windows run per ``(coin, chunk)`` rather than per coin, so a
coin with a huge history is split over many tasks.  Chunk ``c`` owns bars
``[c*C, (c+1)*C)`` and also receives copies of the ``100*max(a)`` bars before
it (the longest lookback, the 100-block moving average) and the ``max(a)`` bars
after it (the forward label); copies are dropped after the windows.  All
horizons read the same chunked, hash-partitioned bars, so Spark shuffles once
and reuses that exchange for every horizon.

Exactness.  Sums run over exact decimal prefix sums (a difference of two
running sums instead of a re-summed 10,000-row frame); block means compare
exactly through their decimal sums; flat windows are detected by ``min = max``
rather than a floating-point zero; divisions by zero give null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.scalar import ratio
from marketflow.schemas import DEC_SQL, FEATURE_NAMES, HORIZONS
from marketflow.session import cpu_partitions

DEFAULT_CHUNK_BARS = 250_000
MA_SIZES = (20, 100)
RSI_BLOCKS = range(1, 14)        # d_k for k = 1..13 uses block means 1..14
BB_BLOCKS = range(1, 15)         # Bollinger over typical prices of blocks 1..14
CCI_BLOCKS = range(3, 21)        # CCI reference blocks 3..20, against block 2
STOCH_BLOCKS = range(1, 20)      # close range over blocks 1..19
AROON_BLOCKS = range(2, 21)      # Aroon over block means 2..20
AROON_PERIOD = 20
# Aroon's running minimum starts from this value, so when every block mean is
# at least this large aroon_down keeps its starting value of 5.
AROON_MIN_START = 9999
AROON_MIN_START_VALUE = 5.0
CCI_SCALE = 0.015

_SUMMED = {"close": "close_value", "volume": "volume", "trades": "trades",
           "tbav": "taker_buy_asset_volume"}


def lookback_bars(a: int) -> int:
    """Bars before row ``i`` that any indicator of horizon ``a`` reads."""
    return max(MA_SIZES) * a


def chunk_bars(bars: DataFrame, horizons=HORIZONS, chunk_size: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Copy each bar into every chunk whose window frames reach it, then hash-partition."""
    behind = lookback_bars(max(horizons))
    ahead = max(horizons)
    c = F.lit(int(chunk_size))
    first = F.greatest(F.lit(0).cast("long"), F.floor((F.col("idx") - ahead) / c))
    last = F.floor((F.col("idx") + behind) / c)
    n = cpu_partitions(bars.sparkSession)
    return (bars.withColumn("chunk", F.explode(F.sequence(first, last)))
            .repartition(n, "coin", "chunk"))


def _lag(col: str, n: int, w) -> Column:
    return F.lag(col, n).over(w)


def horizon_blocks(chunked: DataFrame, a: int, chunk_size: int = DEFAULT_CHUNK_BARS,
                   labelled: bool = True, exact: bool = False, typical: bool = False) -> DataFrame:
    """All block statistics of horizon ``a`` for the rows a feature table keeps.

    Kept rows: bars owned by their chunk with ``idx >= 100a`` and, when
    ``labelled``, a bar ``a`` steps ahead (i.e. ``idx <= N-a-1``).

    Block-0 statistics come from frames over the bar order ``w``.  Earlier
    blocks come from the stride window ``ws`` over ``(coin, chunk, idx % a)``:
    block k of row ``i`` is block 0 of row ``i - k*a``, which is ``k`` rows
    back in ``ws``, so "blocks p..q" is the frame ``rowsBetween(-q, -p)``.  The
    chunked bars are already clustered by ``(coin, chunk)``, which satisfies
    ``ws`` without another shuffle.

    Prices enter the windows as doubles (every decimal(24,8) price with up to
    15 significant digits maps to a distinct double) and block close sums as
    exact integers in units of 1e-8, so block means compare exactly.
    ``exact`` adds the decimal block statistics and ``typical`` the typical
    price of each of blocks 1..20, for the queries that return them.
    """
    w = Window.partitionBy("coin", "chunk").orderBy("idx")
    ws = Window.partitionBy("coin", "chunk", F.col("idx") % F.lit(a)).orderBy("idx")
    block = w.rowsBetween(-a, -1)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    dbl = {c: F.col(c).cast("double") for c in ("open_value", "close_value", "high", "low")}
    close_units = (F.col("close_value") * F.lit(10 ** 8)).cast("long")

    # Layer 1: block-0 extremes and sums, edge prices, running (exclusive) prefix sums.
    exact_cols = [
        F.max("high").over(block).alias("dec_high"),
        F.min("low").over(block).alias("dec_low"),
        F.lag("open_value", a).over(w).alias("dec_open"),
        F.lag("close_value", 1).over(w).alias("dec_close"),
        F.sum("volume").over(block).alias("dec_volume"),
        F.sum("trades").over(block).alias("dec_trades"),
    ] if exact else []
    layer1 = chunked.select(
        "coin", "chunk", "idx", "open_time", "close_value",
        F.max(dbl["high"]).over(block).alias("block_high"),
        F.min(dbl["low"]).over(block).alias("block_low"),
        F.min(dbl["close_value"]).over(block).alias("block_min_close"),
        F.max(dbl["close_value"]).over(block).alias("block_max_close"),
        F.lag(dbl["open_value"], a).over(w).alias("block_open"),
        F.lag(dbl["close_value"], 1).over(w).alias("block_close"),
        F.lead(dbl["close_value"], a).over(w).alias("future_close"),
        F.sum(close_units).over(block).alias("s_0"),
        *[F.sum(F.col(src).cast("double")).over(block).alias(f"s0_{name}")
          for name, src in _SUMMED.items() if name != "close"],
        *[F.coalesce(F.sum(F.col(src).cast("double")).over(before), F.lit(0.0)).alias(f"p_{name}")
          for name, src in _SUMMED.items()],
        *exact_cols,
    )

    # Layer 2: moving sums as differences of prefix sums; block-0 typical price;
    # the change of block mean from the block before (in sum units, the 1/a cancels in RSI).
    ma_sums = [(F.col(f"p_{n}") - _lag(f"p_{n}", size * a, w)).alias(f"ma_sum_{n}_{size}")
               for n in _SUMMED for size in MA_SIZES]
    tp0 = ((F.col("s_0").cast("double") / (a * 1e8) + F.col("block_high") + F.col("block_low"))
           / 3.0).alias("tp_0")
    step = (F.col("s_0") - F.lag("s_0", 1).over(ws)).cast("double").alias("d_0")
    layer2 = layer1.select("*", *ma_sums, tp0, step)

    # Layer 3: summaries over earlier blocks as frames of the stride window.
    def blocks(first: int, last: int):
        return ws.rowsBetween(-last, -first)

    rsi_frame = blocks(RSI_BLOCKS[0], RSI_BLOCKS[-1])
    bb_frame = blocks(BB_BLOCKS[0], BB_BLOCKS[-1])
    cci_frame = blocks(CCI_BLOCKS[0], CCI_BLOCKS[-1])
    stoch_frame = blocks(STOCH_BLOCKS[0], STOCH_BLOCKS[-1])
    aroon_frame = blocks(AROON_BLOCKS[0], AROON_BLOCKS[-1])
    tp = F.col("tp_0")
    summaries = [
        F.sum(F.greatest(F.col("d_0"), F.lit(0.0))).over(rsi_frame).alias("rsi_gain"),
        F.sum(F.abs(F.col("d_0"))).over(rsi_frame).alias("rsi_move"),
        F.avg(tp).over(bb_frame).alias("bb_mid"),
        F.stddev_samp(tp).over(bb_frame).alias("bb_sd"),
        F.lag(tp, 2).over(ws).alias("tp_2"),
        F.avg(tp).over(cci_frame).alias("cci_mean"),
        F.stddev_samp(tp).over(cci_frame).alias("cci_sd"),
        F.max(tp).over(cci_frame).alias("cci_max"),
        F.min(tp).over(cci_frame).alias("cci_min"),
        F.min("block_min_close").over(stoch_frame).alias("stoch_lo"),
        F.max("block_max_close").over(stoch_frame).alias("stoch_hi"),
        # Highest and lowest block mean of blocks 2..20; ties go to the oldest block.
        F.max(F.struct(F.col("s_0").alias("s"), (-F.col("idx")).alias("neg_idx")))
        .over(aroon_frame).alias("aroon_top"),
        F.min(F.struct(F.col("s_0").alias("s"), F.col("idx").alias("idx")))
        .over(aroon_frame).alias("aroon_bottom"),
    ]
    if typical:
        summaries += [F.lag(tp, k).over(ws).alias(f"tp_{k}") for k in range(1, 21) if k != 2]
    layer3 = layer2.select("*", *summaries)

    owned = F.floor(F.col("idx") / F.lit(int(chunk_size))) == F.col("chunk")
    keep = owned & (F.col("idx") >= F.lit(max(MA_SIZES) * a))
    if labelled:
        keep = keep & F.col("future_close").isNotNull()
    return layer3.where(keep).withColumn("aggregation", F.lit(a).cast("int"))


# ---------------------------------------------------------------- expressions
# Each function below maps the columns of ``horizon_blocks`` to output columns.

def block_stats_cols(a: int) -> list[Column]:
    return [
        F.col("dec_high").cast(DEC_SQL).alias("block_high"),
        F.col("dec_low").cast(DEC_SQL).alias("block_low"),
        F.col("dec_open").cast(DEC_SQL).alias("block_open"),
        F.col("dec_close").cast(DEC_SQL).alias("block_close"),
        F.col("dec_volume").cast(DEC_SQL).alias("block_volume"),
        F.col("dec_trades").cast("long").alias("block_trades"),
        (F.col("s0_tbav").cast("double") / a).alias("block_tbav"),
    ]


def price_swing_cols(a: int) -> list[Column]:
    return [
        ratio(F.col("block_high") - F.col("block_low"), F.col("block_low")).alias("high_low_swing"),
        ratio(F.col("block_close") - F.col("block_open"), F.col("block_open")).alias("price_swing"),
    ]


def _ma(name: str, size: int) -> Column:
    return F.col(f"ma_sum_{name}_{size}").cast("double") / size


def moving_average_cols(a: int) -> list[Column]:
    return [_ma(n, s).alias(f"ma_{n}_{s}") for n in _SUMMED for s in MA_SIZES]


def _block_value(name: str, a: int) -> Column:
    if name == "close":
        return F.col("block_close").cast("double")
    if name == "tbav":
        return F.col("s0_tbav").cast("double") / a
    return F.col(f"s0_{name}").cast("double")


def ma_deviation_cols(a: int) -> list[Column]:
    out = []
    for n in _SUMMED:
        for s in MA_SIZES:
            out.append(ratio(F.abs(_block_value(n, a) - _ma(n, s)), _ma(n, s)).alias(f"{n}_mdev_{s}"))
    return out


def ma_oscillator_cols(a: int) -> list[Column]:
    slow, fast = max(MA_SIZES), min(MA_SIZES)
    return [ratio(_ma(n, slow), _ma(n, fast)).alias(f"{n}_oscillator") for n in _SUMMED]


def rsi_col(a: int) -> Column:
    # Block-mean differences come from exact block sums; the 1/a factor cancels.
    return (F.lit(100.0) * F.try_divide(F.col("rsi_gain"), F.col("rsi_move"))).alias("rsi")


def typical_price_cols(a: int) -> list[Column]:
    return [F.col(f"tp_{k}").alias(f"tp_{k}") for k in range(0, 21)]


def bollinger_band_cols(a: int) -> list[Column]:
    mid, sd = F.col("bb_mid"), F.col("bb_sd")
    return [mid.alias("bb_mid"), (mid + 2 * sd).alias("bb_up"), (mid - 2 * sd).alias("bb_lo")]


def bollinger_feature_cols(a: int) -> list[Column]:
    mid, sd = F.col("bb_mid"), F.col("bb_sd")
    up, lo = mid + 2 * sd, mid - 2 * sd
    close = F.col("block_close")
    return [
        ratio(F.abs(lo - up), mid).alias("bb_band_range"),
        ratio(F.abs(up - close), close).alias("bb_up_mdev"),
        ratio(F.abs(lo - close), close).alias("bb_lo_mdev"),
    ]


def cci_col(a: int) -> Column:
    # A flat reference window (all typical prices equal) has no spread: null.
    flat = F.col("cci_max") == F.col("cci_min")
    value = F.try_divide(F.col("tp_2") - F.col("cci_mean"), F.lit(CCI_SCALE) * F.col("cci_sd"))
    return F.when(flat, F.lit(None).cast("double")).otherwise(value).alias("cci")


def stochastic_col(a: int) -> Column:
    lo, hi = F.col("stoch_lo"), F.col("stoch_hi")
    m0 = F.col("s_0").cast("double") / (a * 1e8)
    return ratio(m0 - lo, hi - lo).alias("stoch")


def aroon_cols(a: int) -> list[Column]:
    # Block means compare exactly through their integer block sums (all divided by a).
    # The extreme's block number follows from its bar index: k = (i - idx) / a.
    ku = (F.col("idx") + F.col("aroon_top.neg_idx")) / F.lit(a)
    kd = (F.col("idx") - F.col("aroon_bottom.idx")) / F.lit(a)
    first = AROON_BLOCKS[0]
    up = F.lit(100.0) * (AROON_PERIOD - (ku - first)) / AROON_PERIOD
    down = F.lit(100.0) * (AROON_PERIOD - (kd - first)) / AROON_PERIOD
    all_high = F.col("aroon_bottom.s") >= F.lit(AROON_MIN_START * a * 10 ** 8)
    down = F.when(all_high, F.lit(AROON_MIN_START_VALUE)).otherwise(down)
    return [up.cast("double").alias("aroon_up"), down.cast("double").alias("aroon_down")]


def forward_return_cols(a: int) -> list[Column]:
    return [
        F.col("open_time"),
        F.col("close_value").cast(DEC_SQL).alias("close_value"),
        (ratio(F.col("future_close"), F.col("close_value")) - 1.0).alias("prediction"),
    ]


def feature_cols(a: int, labelled: bool = True) -> list[Column]:
    """The bar's time and close, the 22 indicators in model order and the label."""
    made = (price_swing_cols(a) + ma_deviation_cols(a) + ma_oscillator_cols(a)
            + [rsi_col(a), cci_col(a)] + bollinger_feature_cols(a) + [stochastic_col(a)]
            + aroon_cols(a))
    lookup = dict(zip(_INDICATOR_ORDER, made))
    out = [F.col("open_time"), F.col("close_value").cast(DEC_SQL).alias("close_value")]
    out += [lookup[name] for name in FEATURE_NAMES]
    if labelled:
        out.append((ratio(F.col("future_close"), F.col("close_value")) - 1.0).alias("prediction"))
    return out


# Names of the columns built in ``feature_cols``, in the order they are made.
_INDICATOR_ORDER = (
    ["high_low_swing", "price_swing"]
    + [f"{n}_mdev_{s}" for n in _SUMMED for s in MA_SIZES]
    + [f"{n}_oscillator" for n in _SUMMED]
    + ["rsi", "cci", "bb_band_range", "bb_up_mdev", "bb_lo_mdev", "stoch", "aroon_up", "aroon_down"]
)


# Above this many coins the per-horizon coin filter is skipped rather than broadcast.
MAX_BROADCAST_COINS = 1_000_000


def _coins_reaching(bars: DataFrame, idx: int):
    """Coins with a bar numbered ``idx`` or later, as a broadcast side; None when too many to ship.

    ``bars`` may hold only a tail of each coin's bars (incremental runs), so the
    test is on any later bar, not on bar ``idx`` itself.
    """
    live = bars.where(F.col("idx") >= F.lit(int(idx))).select("coin").distinct()
    if live.count() > MAX_BROADCAST_COINS:
        return None
    return F.broadcast(live)


def per_horizon(bars: DataFrame, columns, horizons=HORIZONS,
                chunk_size: int = DEFAULT_CHUNK_BARS, labelled: bool = True,
                exact: bool = False, typical: bool = False) -> DataFrame:
    """Union over horizons of ``(coin, aggregation, idx) + columns(a)`` rows.

    A coin has rows at horizon ``a`` only if it reaches bar ``100a`` (unlabelled)
    or ``101a`` (labelled, the label bar ``a`` ahead of row ``100a``).  Coins
    short of that are left out of the horizon's windows before they run; the
    filter is a broadcast semi-join on one row per coin, so the chunked bars
    keep their partitioning.
    """
    chunked = chunk_bars(bars, horizons, chunk_size)
    parts = []
    for a in horizons:
        live = _coins_reaching(bars, (max(MA_SIZES) + (1 if labelled else 0)) * a)
        source = chunked if live is None else chunked.join(live, "coin", "left_semi")
        blocks = horizon_blocks(source, a, chunk_size, labelled, exact, typical)
        parts.append(blocks.select("coin", "aggregation", "idx", *columns(a)))
    return reduce(DataFrame.unionByName, parts)
