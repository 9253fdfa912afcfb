"""Count byte-level BPE tokens with array merges over many words at once."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.tables import small_text_batches

CHUNK_CHARS = 1 << 20      # texts are split so many characters at a time
CACHED_PIECES = 500_000    # token counts a worker remembers
CACHED_LENGTH = 64         # longer pieces are counted but not remembered
NONE = np.int32(2 ** 31 - 1)

# How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest take the characters from 256 on.
    """
    spare = iter(range(256, 512))
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairTable:
    """Rank and result of each mergeable pair of symbols, looked up for whole arrays."""

    def __init__(self, pairs: np.ndarray, results: np.ndarray, bits: int = 19):
        self.bits, self.levels = np.uint64(64 - bits), []
        ranks = np.arange(len(pairs), dtype=np.int32)
        self.results = results.astype(np.int32)
        factor = 0x9E3779B97F4A7C15
        while len(pairs):
            slot = self.slots(pairs, factor)
            _, first = np.unique(slot, return_index=True)
            keys, values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE)
            keys[slot[first]], values[slot[first]] = pairs[first], ranks[first]
            self.levels.append((factor, keys, values))
            rest = np.ones(len(pairs), bool)
            rest[first] = False
            pairs, ranks = pairs[rest], ranks[rest]
            factor = (factor * 0xD1342543DE82EF95 + 2) % 2 ** 64 | 1

    def slots(self, pairs: np.ndarray, factor: int) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(factor)) >> self.bits).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where it cannot merge."""
        pairs = (left.astype(np.int64) << 32) | right
        out = np.full(len(pairs), NONE)
        for factor, keys, values in self.levels:
            slot = self.slots(pairs, factor)
            out = np.where(keys[slot] == pairs, values[slot], out)
        return out


class BytePairCounter:
    """Token counts of texts under the byte-level BPE vocabulary stored at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, merges = stored["model"]["vocab"], stored["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.table = PairTable(pairs, np.array([vocab[a + b] for a, b in merges]))
        self.first = np.array([vocab[c] for c in byte_symbols()], np.int32)
        special = [t["content"] for t in stored["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def merged_lengths(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each piece when no pair can merge any more.

        All pieces lie one after another in one array.  In each round every piece merges
        its lowest-ranked pair, wherever it occurs; finished pieces leave the array.
        """
        raw = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), lengths)
        while len(symbols) > 1:
            ranks = np.append(self.table.ranks(symbols[:-1], symbols[1:]), NONE)
            ranks[:-1][owner[:-1] != owner[1:]] = NONE
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            merge = (ranks == best) & (best != NONE)
            at = np.flatnonzero(merge)
            if not len(at):
                break
            # In a run such as "aaa" every second place merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = self.table.results[ranks[at]]
            keep = best != NONE
            keep[at + 1] = False
            np.subtract.at(lengths, owner[at], 1)
            symbols, owner = symbols[keep], owner[keep]
        return lengths

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; special tokens written in a text count as one."""
        out, begin = [], 0
        while begin < len(texts):
            end, chars = begin, 0
            while end < len(texts) and (end == begin or chars + len(texts[end]) <= CHUNK_CHARS):
                chars += len(texts[end])
                end += 1
            split, special = [], []
            for text in texts[begin:end]:
                parts = self.special.split(text) if self.special else [text]
                special.append(len(parts) - 1)
                split.append([piece for part in parts for piece in SPLIT.findall(part)]
                             if len(parts) > 1 else SPLIT.findall(text))
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            new = list(set().union(*split) - self.known.keys())
            self.known.update(zip(new, self.merged_lengths(new).tolist()))
            out += [sum(map(self.known.__getitem__, pieces)) + n for pieces, n in zip(split, special)]
            for piece in new:
                if len(piece) > CACHED_LENGTH:
                    del self.known[piece]
            begin = end
        return out


@lru_cache(maxsize=2)
def counter(path: str) -> BytePairCounter:
    return BytePairCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of a byte-level BPE file in the ``tokenizers`` format that every
    executor can read.  Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  Null counts as empty.
    """
    small_text_batches(docs)
    def count(batches):
        for batch in batches:
            texts = batch.column(2).fill_null("").to_pylist()
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counter(vocabulary).count(texts), pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
