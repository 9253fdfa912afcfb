"""Find and mask secrets in texts: fixed patterns, and a conditional random field over words.

The patterns teach the field what secrets and their surroundings look like; it then also
finds those that no pattern names.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm import text_arrays as ta
from marketflow.llm.tables import bounded_sample, small_text_batches

TRAINING_TEXTS = 400        # about so many texts with a key word, and as many without, train the field
WINDOW = 48                 # words around a secret that the field learns from
ROUNDS = 150                # gradient steps
MASK = "[secret]"

# Patterns in the order their spans are listed; ``least`` is the shortest match that counts.
ASSIGN = re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "field"]
HINTS = ("passw", "secret", "token", "apikey", "api_key")     # every assignment holds one of them

# A key word with its sign, and the whole value behind it: up to the closing quote on the same line, else up
# to white space or a quote that ends a word.  Punctuation that ends a phrase is left out, but "!" and "?" are not.
KEY = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*", re.ASCII)
QUOTED = re.compile(r"""(["'])((?:\\.|(?!\1)[^\\\n])*)\1""")
BARE = re.compile(r"""["']?([A-Za-z0-9+/_.=-](?:[^\s"']|["'](?=\w))*)(?<![,;:)\]}>])""")
LEAST_VALUE = 6
EDGES = " \t\n\r\v\f\"'"

NEIGHBOURS = 512            # hash buckets for neighbouring words
SHAPES = 8 * 5 * 4
SIZES = [SHAPES, 8 * 6, NEIGHBOURS, NEIGHBOURS, NEIGHBOURS, 4]
STARTS = np.cumsum([0, *SIZES])
LOWERCASE, UPPERCASE, DIGIT = (np.zeros(256, np.int8) for _ in range(3))
LOWERCASE[97:123] = UPPERCASE[65:91] = DIGIT[48:58] = 1
CLASS = LOWERCASE + 2 * UPPERCASE + 3 * DIGIT


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as ``(start, kind number, end)``, sorted."""
    found, lower = [], text.lower()
    if any(hint in lower for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def value_spans(text: str) -> list[tuple[int, int]]:
    """Key words with their whole values, whatever characters these hold, as ``(start, end)``."""
    found, bare_end, lower = [], 0, text.lower()
    if not any(hint in lower for hint in HINTS):
        return found
    for key in KEY.finditer(text):
        value = QUOTED.match(text, key.end())
        if value is None and key.end() >= bare_end:
            value = BARE.match(text, key.end())
            bare_end = value.end() if value else bare_end
        if value and len(value.group(value.lastindex)) >= LEAST_VALUE:
            found.append((key.start(), value.end(value.lastindex)))
    return found


def uncovered(spans: list[tuple[int, int, int]], wanted: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Parts of the ``wanted`` stretches that the sorted ``spans`` leave open."""
    parts, at, i = [], 0, 0
    for start, end in sorted(wanted):
        at = max(at, start)
        while i < len(spans) and spans[i][0] < end:
            if spans[i][0] > at:
                parts.append((at, spans[i][0]))
            at = max(at, spans[i][2])
            i += 1
        if end > at:
            parts.append((at, end))
            at = end
    return parts


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches, and what they leave open of assigned values."""
    spans = pattern_spans(text)
    return sorted(spans + [(start, 3, end) for start, end in uncovered(spans, value_spans(text))])


def with_field(text: str, spans: list[tuple[int, int, int]], tagged: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``spans`` and what they leave open of the stretches the field ``tagged``, save for mere punctuation."""
    found, whole = [], set(tagged)
    for start, end in uncovered(spans, tagged):
        if (start, end) not in whole:
            part = text[start:end]
            if not any(map(str.isalnum, part)):
                continue
            start, end = end - len(part.lstrip(EDGES)), start + len(part.rstrip(EDGES))
        found.append((start, 3, end))
    return sorted(spans + found)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[ta.Words, np.ndarray]:
    """Words and six feature numbers for each: shape, mixing, three neighbours, kind of text."""
    words = ta.find_words(data, offsets)
    length = words.end - words.start

    def total(mask):
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return sums[words.end] - sums[words.start]

    size = np.minimum(np.log2(np.maximum(length, 1)).astype(np.int64), 7)
    digits, upper = total(DIGIT[data]), total(UPPERCASE[data])
    kind = CLASS[data]
    changes = np.concatenate([[0], kind[1:] != kind[:-1]])[:len(data)]
    shape = (size * 5 + digits * 4 // length) * 4 + upper * 3 // length
    mixed = size * 6 + np.minimum(total(changes) * 10 // length, 5)
    near = []
    for shift in (-1, -2, 1):
        bucket = np.zeros(len(length), np.int64)
        at = np.arange(len(length)) + shift
        inside = (at >= 0) & (at < len(length))
        inside[inside] &= words.text[at[inside]] == words.text[inside]
        bucket[inside] = 1 + (words.hash[at[inside]] % np.uint64(NEIGHBOURS - 1)).astype(np.int64)
        near.append(bucket)
    n = len(offsets) - 1
    symbols = np.bincount(words.text, total(kind == 0), n) / np.maximum(np.bincount(words.text, length, n), 1)
    text_kind = np.minimum((symbols * 8).astype(np.int64), 3)[words.text]
    return words, np.stack([shape, mixed, *near, text_kind]) + STARTS[:-1, None]


class SecretField:
    """Linear-chain field over outside (0), begin (1) and inside (2); outside scores 0."""

    def __init__(self):
        self.weights = np.zeros((STARTS[-1], 2))
        self.moves = np.zeros((3, 3))

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((features.shape[1], 3))
        for row in features:
            out[:, 1:] += self.weights[row]
        return out

    def train(self, windows: list[tuple[np.ndarray, np.ndarray]]) -> SecretField:
        """Fit to windows of features and labels by gradient ascent on their likelihood."""
        n, steps = len(windows), max((len(y) for _, y in windows), default=0)
        if not steps:
            self.weights[:] = -10.0
            return self
        x = np.zeros((len(SIZES), n, steps), np.int64)
        y, real = np.zeros((n, steps), np.int64), np.zeros((n, steps), bool)
        for i, (features, labels) in enumerate(windows):
            x[:, i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, True
        params = [self.weights, self.moves]
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        before = np.concatenate([np.zeros((n, 1), np.int64), y[:, :-1]], axis=1)
        for turn in range(1, ROUNDS + 1):
            score = self.scores(x.reshape(len(SIZES), -1)).reshape(n, steps, 3)
            score[~real] = [0.0, -50.0, -50.0]
            potential, move = np.exp(np.clip(score, -50, 50)), np.exp(self.moves)
            ahead, behind = np.zeros((steps, n, 3)), np.zeros((steps, n, 3))
            state = np.tile([1.0, 0.0, 0.0], (n, 1))
            for t in range(steps):
                state = (state @ move) * potential[:, t]
                state /= state.sum(1, keepdims=True)
                ahead[t] = state
            state = np.tile(move[:, 0], (n, 1))
            for t in range(steps - 1, -1, -1):
                behind[t] = state / state.sum(1, keepdims=True)
                state = (behind[t] * potential[:, t]) @ move.T
            chance = ahead * behind
            chance /= chance.sum(2, keepdims=True)
            miss = (np.eye(3)[y.T] - chance).transpose(1, 0, 2) * real[..., None]
            grad = np.zeros_like(self.weights)
            for row in x:
                for label in (1, 2):
                    grad[:, label - 1] += np.bincount(row.ravel(), miss[..., label].ravel(), STARTS[-1])
            seen, wanted = np.zeros((3, 3)), np.zeros((3, 3))
            np.add.at(seen, (before[real], y[real]), 1)
            previous = np.concatenate([np.tile([1.0, 0.0, 0.0], (1, n, 1)), ahead[:-1]])
            for t in range(steps):
                pair = previous[t][:, :, None] * move * (potential[:, t] * behind[t])[:, None]
                wanted += (pair / pair.sum((1, 2), keepdims=True))[real[:, t]].sum(0)
            for p, g, m, v in zip(params, [grad - 0.1 * self.weights, seen - wanted - 0.1 * self.moves], first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p += 0.1 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
        return self

    def decode(self, text: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Most likely label of every word; each text begins and ends outside.

        A word whose other labels lose more than the moves around it can win back is outside
        in every best path, so the dynamic programme only runs between such words.
        """
        score, moves = self.scores(features), self.moves
        gain = [(moves[:, label, None] - moves[:, :1] + moves[label] - moves[0]).max() for label in (1, 2)]
        open_words = np.flatnonzero((score[:, 1:] + gain >= 0).any(1))
        labels = np.zeros(len(score), np.int64)
        if not len(open_words):
            return labels
        fresh = np.append(True, (np.diff(open_words) > 1) | (np.diff(text[open_words]) > 0))
        starts = np.flatnonzero(fresh)
        sizes = np.diff(np.append(starts, len(open_words)))
        score = score[open_words]
        back = np.zeros((len(open_words), 3), np.int64)
        state = np.tile([0.0, -np.inf, -np.inf], (len(starts), 1))
        for t in range(int(sizes.max())):
            live = np.flatnonzero(sizes > t)
            options = state[live][:, :, None] + self.moves
            back[starts[live] + t] = options.argmax(1)
            state[live] = options.max(1) + score[starts[live] + t]
        current = (state + self.moves[:, 0]).argmax(1)
        for t in range(int(sizes.max()) - 1, -1, -1):
            live = np.flatnonzero(sizes > t)
            labels[open_words[starts[live] + t]] = current[live]
            current[live] = back[starts[live] + t, current[live]]
        return labels


def training_windows(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Words around each pattern match, or the middle of a text without any, with their labels."""
    data = np.frombuffer(text.encode(), np.uint8)
    words, features = word_features(data, np.array([0, len(data)]))
    labels, centres = np.zeros(len(words.start), np.int64), []
    for start, _, end in pattern_spans(text):
        start, end = len(text[:start].encode()), len(text[:end].encode())
        inside = np.flatnonzero((words.end > start) & (words.start < end))
        labels[inside] = 2
        labels[inside[0]] = 1
        centres.append(int(inside[0]))
    out = []
    for centre in (centres or [len(labels) // 2])[:4]:
        part = slice(max(centre - WINDOW // 2, 0), centre + WINDOW // 2)
        if len(labels[part]):
            out.append((features[:, part], labels[part]))
    return out


def train_field(docs: DataFrame) -> SecretField:
    """Train on about ``TRAINING_TEXTS`` hash-chosen texts with a key word and as many without."""
    small_text_batches(docs)
    lower, hit = F.lower("text"), F.contains(F.col("text"), F.lit("AKIA"))
    for hint in HINTS:
        hit = hit | F.contains(lower, F.lit(hint))
    texts = docs.where("text is not null").select("doc_id", "text", hit.alias("hit")).where(F.length("text") < 20_000)
    counts = {row.hit: row["count"] for row in texts.groupBy("hit").count().collect()}
    windows = []
    for wanted, rows in sorted(counts.items()):
        chosen = bounded_sample(texts.where(F.col("hit") == wanted), rows, TRAINING_TEXTS, "doc_id")
        for row in sorted(chosen.select("text").limit(2 * TRAINING_TEXTS).collect()):
            windows += training_windows(row.text)
    return SecretField().train(windows)


def text_spans(texts: pa.Array, field: SecretField) -> list[list[tuple[int, int, int]]]:
    """All spans of each text in code points: patterns, the rest of assigned values, and what only the field finds."""
    strings = texts.fill_null("").to_pylist()
    out = [known_spans(text) for text in strings]
    tagged_parts = {}
    for row, data, offsets in ta.slices(texts):
        words, features = word_features(data, offsets)
        labels = field.decode(words.text, features)
        tagged = np.flatnonzero(labels)
        if not len(tagged):
            continue
        new = np.append(True, (np.diff(tagged) > 1) | (np.diff(words.text[tagged]) > 0)) | (labels[tagged] == 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(tagged)) - 1
        for a, b in zip(tagged[first], tagged[last]):
            text = int(words.text[a])
            whole = data[offsets[text]:offsets[text + 1]].tobytes()
            start = len(whole[:words.start[a] - offsets[text]].decode())
            end = len(whole[:words.end[b] - offsets[text]].decode())
            tagged_parts.setdefault(row + text, []).append((start, end))
    for i, parts in tagged_parts.items():
        out[i] = with_field(strings[i], out[i], parts)
    return out


def small_batches(batches):
    """The same rows, a thousand at a time, so that few texts are held as strings at once."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 1_000):
            yield batch.slice(begin, 1_000)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and
    ``end`` (code points, end exclusive) by start, then kind.  ``assign``, ``access`` and ``hex`` come from
    the patterns.  ``field`` is what these leave open: the rest of an assigned value, which may hold any
    character, and what the trained field finds.  Null and empty texts have no spans.
    """
    field = train_field(docs)

    def scan(batches):
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in small_batches(batches):
            spans = [[(KINDS[k], s, e) for s, k, e in found] for found in text_spans(batch.column(1), field)]
            rows = [[dict(zip(("kind", "start", "end"), span)) for span in found] for found in spans]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; all rows and columns stay."""
    field = train_field(docs)
    at = docs.columns.index("text")

    def mask(batches):
        for batch in small_batches(batches):
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(text_spans(batch.column(at), field)):
                parts, end = [], 0
                for start, _, stop in spans:
                    if start > end or not parts:      # spans that touch share one mask
                        parts += [texts[i][end:start], MASK]
                    end = max(end, stop)
                if parts:
                    texts[i] = "".join(parts) + texts[i][end:]
            columns = [pa.array(texts, pa.string()) if c == at else batch.column(c) for c in range(batch.num_columns)]
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)
