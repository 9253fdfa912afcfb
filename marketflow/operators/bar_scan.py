"""Exact dollar-bar boundaries for one series of candles, split into independent chunks.

The bar rule is sequential: a candle closes a bar when the running total of
notional since the last close is strictly greater than the threshold, and the
total then restarts at zero.  Where a chunk of candles closes bars therefore
depends on the total it starts with.  This module describes a chunk as a
function of that starting total, so that chunks can be summarised in parallel
and chained afterwards on one small row per chunk:

* ``walk`` runs the rule over a chunk from a given starting total.
* ``summarise`` splits the possible starting totals ``[0, T]`` into segments.
  Within a segment the chunk closes its first bar at the same candle, so the
  rest of the walk, the number of closes and the ending total are fixed.  After
  its first close every walk restarts from zero, and two walks that close at the
  same candle agree from there on, so each segment's walk only needs following
  until it meets the walk that starts from zero.
* ``resolve`` chains chunk summaries in walk order: the starting total of each
  chunk and the number of bars closed before it.

All amounts are integers (notional in units of 1e-8), so every comparison is
exact.  Cumulative sums of one chunk must stay below 2**62 units.
"""

from __future__ import annotations

import numpy as np

MAX_CHUNK_UNITS = 2 ** 62


def walk(units: np.ndarray, threshold: int, start: int = 0):
    """Bar number (within the walk), closing flag and running total per candle, and the end total."""
    n = len(units)
    bar = np.empty(n, dtype=np.int64)
    closes = np.zeros(n, dtype=bool)
    running = np.empty(n, dtype=np.int64)
    total, k = int(start), 0
    for i, u in enumerate(units.tolist()):
        total += u
        running[i] = total
        bar[i] = k
        if total > threshold:
            closes[i] = True
            k += 1
            total = 0
    return bar, closes, running, total


def summarise(units: np.ndarray, threshold: int) -> dict:
    """Segments ``(lo, hi]`` of the starting total with the chunk's close count and end total.

    ``passthrough`` marks the segment without any close, whose end total is the
    starting total plus ``end``.
    """
    # A candle above the threshold closes a bar whatever came before, so its excess does not matter.
    units = np.minimum(units, threshold + 1)
    n = len(units)
    cum = np.cumsum(units, dtype=np.int64)
    if n and cum[-1] >= MAX_CHUNK_UNITS:
        raise ValueError("a chunk holds too much notional for exact integer sums; use shorter chunks")
    _, zero_closes, _, zero_end = walk(units, threshold, 0)
    zc = np.flatnonzero(zero_closes)
    before = np.concatenate([[0], cum[:-1]]) if n else cum
    lo, hi, count, end, passthrough = [], [], [], [], []
    if len(zc):
        first = int(zc[0])
        lo.append(-1)
        hi.append(threshold - int(before[first]))
        count.append(len(zc))
        end.append(int(zero_end))
        passthrough.append(False)
    else:
        first = n
        lo.append(-1)
        hi.append(threshold - int(cum[-1]) if n else threshold)
        count.append(0)
        end.append(int(cum[-1]) if n else 0)
        passthrough.append(True)

    # Starting totals in (T - cum[j], T - cum[j-1]] close the first bar at candle j < first.
    js = np.arange(first, dtype=np.int64)
    js = js[units[js] > 0] if first else js
    c = js.copy()
    closed = np.ones(len(js), dtype=np.int64)
    out_count = np.zeros(len(js), dtype=np.int64)
    out_end = np.zeros(len(js), dtype=np.int64)
    active = np.ones(len(js), dtype=bool)
    while active.any():
        idx = np.flatnonzero(active)
        merged = zero_closes[c[idx]]
        m = idx[merged]
        out_count[m] = closed[m] + (len(zc) - np.searchsorted(zc, c[m], side="right"))
        out_end[m] = zero_end
        active[m] = False
        rest = idx[~merged]
        nxt = np.searchsorted(cum, cum[c[rest]] + threshold, side="right")
        off = nxt >= n
        gone = rest[off]
        out_count[gone] = closed[gone]
        out_end[gone] = cum[n - 1] - cum[c[gone]]
        active[gone] = False
        moving = rest[~off]
        c[moving] = nxt[~off]
        closed[moving] += 1
    lo += (threshold - cum[js]).tolist()
    hi += (threshold - before[js]).tolist()
    count += out_count.tolist()
    end += out_end.tolist()
    passthrough += [False] * len(js)
    return {"lo": lo, "hi": hi, "count": count, "end": end, "passthrough": passthrough}


def resolve(summaries: list[dict]) -> list[tuple[int, int]]:
    """Starting total and bars closed before, for each chunk summary given in walk order."""
    out = []
    total, offset = 0, 0
    for s in summaries:
        lo, hi = np.asarray(s["lo"]), np.asarray(s["hi"])
        hit = np.flatnonzero((lo < total) & (total <= hi))
        k = int(hit[0])
        out.append((total, offset))
        offset += int(s["count"][k])
        total = total + int(s["end"][k]) if s["passthrough"][k] else int(s["end"][k])
    return out
