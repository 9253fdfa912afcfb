"""Pack tokenised documents into fixed windows with next to no padding.

Lengths are packed by histogram: non-negative least squares finds how often each
combination of a few lengths should be used, and what rounding leaves over fills the
remaining gaps piece by piece.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.token_counts import byte_symbols
from marketflow.llm.tables import small_text_batches

END_ID = 2
UNITS = 64                  # length classes per window
DEPTH = 3                   # most documents in one combination
POOL_TOKENS = 8_000_000     # documents are packed in pools of about this size, 32 MB of ids
CACHED_PIECES = 500_000     # pieces of text whose ids a worker remembers

# How such vocabularies split lower-cased text; white space is dropped.
SPLIT = regex.compile(r"\p{L}+|\p{N}|'s|'t|'re|'ve|'m|'ll|'d|[^\p{White_Space}\p{L}\p{N}]+")


class PieceIds(dict):
    """Token ids (little-endian 32-bit) by piece of text, each looked up once and remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.symbols = dict(enumerate(byte_symbols()))
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: np.array([i], "<u4").tobytes() for i, t in special.items()}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if special else None

    def __missing__(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self.symbols)
        ids = np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()
        self[piece] = ids
        return ids

    def plain(self, text: str) -> bytes:
        # Each character is lower-cased on its own, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))

    def text(self, text: str) -> bytes:
        """Ids of a whole text; special tokens written in it keep their own ids."""
        if len(self) > CACHED_PIECES:
            self.clear()
        if self.parts is None or not self.parts.search(text):
            return self.plain(text)
        return b"".join(self.special[part] if part in self.special else self.plain(part)
                        for part in self.parts.split(text))


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


@lru_cache(maxsize=2)
def combinations(units: int, depth: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All combinations of at most ``depth`` length classes that fill a window, and their matrix."""
    found = [c for n in range(1, depth + 1)
             for c in combinations_with_replacement(range(units, 0, -1), n) if sum(c) == units]
    matrix = np.zeros((units, len(found)))
    for column, combination in enumerate(found):
        for length in combination:
            matrix[length - 1, column] += 1
    return found, matrix


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gram, right = a.T @ a, a.T @ b
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, right - gram @ x)
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, np.abs(right).max()):
            break
        used[best] = True
        while used.any():
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if trial[used].min() > 0:
                x = trial
                break
            low = used & (trial <= 0)
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-12))
            x = x + step * (trial - x)
            used &= x > 1e-9
            x[~used] = 0
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: pieces ``(document, start, length, sequence, offset)``.

    A document longer than the window gives full windows first.  The rest is combined by
    the least-squares counts, rounded down.  Documents left over are cut to fill the gaps and
    then further windows; the very last tokens form sequences of power-of-two lengths, which
    need no padding.
    """
    pieces, sequence = [], 0
    pools: list[list[int]] = [[] for _ in range(UNITS + 1)]
    start = lengths // window * window
    for document in np.argsort(-lengths, kind="stable").tolist():
        for at in range(0, int(start[document]), window):
            pieces.append((document, at, window, sequence, 0))
            sequence += 1
        rest = int(lengths[document] - start[document])
        if rest:
            pools[-(-rest * UNITS // window)].append(document)
    found, matrix = combinations(UNITS, DEPTH)
    counts = nonnegative_least_squares(matrix, np.array([len(p) for p in pools[1:]], float))
    gaps = []
    for column in np.argsort(-counts, kind="stable").tolist():
        for _ in range(int(counts[column] + 1e-6)):
            if any(len(pools[u]) < found[column].count(u) for u in set(found[column])):
                break
            offset = 0
            for unit in found[column]:
                document = pools[unit].pop()
                size = int(lengths[document] - start[document])
                pieces.append((document, int(start[document]), size, sequence, offset))
                offset += size
            if offset < window:
                gaps.append((sequence, offset))
            sequence += 1

    rest = [d for pool in reversed(pools) for d in pool]
    left = int(sum(lengths[d] - start[d] for d in rest))
    gaps.reverse()
    place, offset, room = -1, 0, 0
    for document in rest:
        at, end = int(start[document]), int(lengths[document])
        while at < end:
            if not room:
                if gaps:
                    place, offset = gaps.pop()
                    room = window - offset
                else:
                    place, offset = sequence, 0
                    room = window if left >= window else 1 << (left.bit_length() - 1)
                    sequence += 1
            size = min(room, end - at)
            pieces.append((document, at, size, place, offset))
            at, offset, room, left = at + size, offset + size, room - size, left - size
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 4096) -> DataFrame:
    """Pack every whole text of ``docs`` (``doc_id``, ``text``) into windows of ``window`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file that drops white space, readable by every
    executor.  A document is its ids and ``END_ID``; null counts as empty.  Returns one row per
    piece: ``doc_id``, ``start`` and ``length`` within the document, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Every task packs its own documents, pool by
    pool, so no text is shuffled; repeated documents are packed as often as they occur.
    """
    small_text_batches(docs)
    end = np.array([END_ID], "<u4").tobytes()

    def tables(pool, pieces, number):
        for begin in range(0, len(pieces), 5_000):
            part = pieces[begin:begin + 5_000]
            document, start, length, sequence, offset = (np.array(c) for c in zip(*part))
            yield pa.record_batch([
                pa.array([pool[d][0] for d in document], pa.int64()), pa.array(start), pa.array(length),
                pa.array([pool[d][1][4 * s:4 * (s + n)] for d, s, n, *_ in part], pa.binary()),
                pa.array([len(pool[d][1]) // 4 for d in document], pa.int64()),
                pa.array(sequence + number), pa.array(offset),
            ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def pack(batches):
        ids = piece_ids(vocabulary)
        number, pool, tokens = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                pool.append((doc_id, ids.text(text.as_py()) + end))
                tokens += len(pool[-1][1]) // 4
                if tokens >= POOL_TOKENS:
                    pieces = pack_lengths(np.array([len(ids) // 4 for _, ids in pool]), window)
                    yield from tables(pool, pieces, number)
                    number += 1 + max(piece[3] for piece in pieces)
                    pool, tokens = [], 0
        if pool:
            yield from tables(pool, pack_lengths(np.array([len(ids) // 4 for _, ids in pool]), window), number)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
