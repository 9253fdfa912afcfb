"""Words and rolling hashes of whole texts as numpy arrays, one Arrow batch at a time.

Texts stay in Arrow's UTF-8 buffer: words are found as runs of word bytes, so a
batch costs a handful of array operations instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

# Bytes of words that end at ASCII white space, and of words made of digits,
# lower-case ASCII letters and everything beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True


class Words(NamedTuple):
    """Words of some texts: text number, first byte, end byte and a 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring texts of about ``limit`` bytes: first row, bytes, offsets.

    A null text counts as empty; a longer text forms its own group and is never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def run_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true bytes; a run never crosses from one text into the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run (runs are in order and do not overlap)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = data[np.repeat(starts, lengths) + within].astype(np.uint64) + np.uint64(1)
    values *= powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, first) ^ mix(lengths.astype(np.uint64)))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE,
               fold: np.ndarray = LOWER) -> Words:
    """All words of the texts; ``fold`` maps bytes first (``LOWER`` lower-cases A-Z only)."""
    data = fold[data]
    starts, ends = run_bounds(word_bytes[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(text, starts, ends, run_hashes(data, starts, ends))


def rolling(text: np.ndarray, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``k`` neighbouring words, and the number of the word each begins at."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    weights = powers(k + 1)[1:]
    total = hashes[:n] * weights[0]
    for j in range(1, k):
        total += hashes[j:n + j] * weights[j]
    at = np.flatnonzero(text[:n] == text[k - 1:])
    return mix(total[at]), at
