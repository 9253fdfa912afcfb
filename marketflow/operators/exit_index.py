"""First exits of many lots and many rule configurations over one price series.

The highest prices of all spans of 1, 2, 4, ... bars are computed once per series and serve every
configuration; only the lowest prices at SELL signals depend on the configuration.  A lot skips ahead by whole
spans whose extreme price triggers nothing, so it needs a logarithmic number of steps.
"""

from __future__ import annotations

import numpy as np


def spans(values: np.ndarray, pick) -> list[np.ndarray]:
    """``pick`` over every span of 1, 2, 4, ... neighbouring values."""
    out, step = [values], 1
    while 2 * step <= len(values):
        out.append(pick(out[-1][:-step], out[-1][step:]))
        step *= 2
    return out


class ExitIndex:
    """Exits over one series of positive or zero prices in time order."""

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self.highs = spans(prices, np.maximum)

    def first_exits(self, entries: np.ndarray, sells: np.ndarray, min_profit: float, max_loss: float) -> np.ndarray:
        """For each entry the first bar at or after it that takes profit or stops the lot; -1 while it stays open.

        A bar takes profit above ``min_profit`` and stops a lot below ``max_loss`` if ``sells`` holds there.
        """
        prices, n = self.prices, len(self.prices)
        lows = spans(np.where(sells, prices, np.inf), np.minimum)
        entry = prices[entries]
        valid = entry != 0
        at = entries.copy()
        with np.errstate(divide="ignore", invalid="ignore"):
            for level in range(len(self.highs) - 1, -1, -1):
                inside = valid & (at + (1 << level) <= n)
                place = np.where(inside, at, 0)
                exits = ((self.highs[level][place] / entry - 1 > min_profit)
                         | (lows[level][place] / entry - 1 < max_loss))
                at = np.where(inside & ~exits, at + (1 << level), at)
        return np.where(valid & (at < n), at, -1)
