"""Keep or reject documents by repetition rules and by likeness to trusted text.

Likeness is a log-likelihood ratio of hashed word n-grams between trusted documents
and the whole corpus, averaged over the document's n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm import text_arrays as ta
from marketflow.llm.tables import bounded_sample, small_text_batches

BUCKETS = 10_000          # hash buckets of words and word pairs
LABELLED_ROWS = 100_000   # at most about so many labelled documents shape the trusted model
SCORE_STEP = 0.01         # width of a bin of scores when the threshold is chosen
CLEAN_KEPT = 0.995        # share of trusted documents that the threshold must keep

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true bytes in each text."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks items equal to an earlier one, and to any other one, of the same text."""
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, shared = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def text_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts that the repetition rules and reports use, one value per text."""
    n = len(offsets) - 1
    words = ta.find_words(data, offsets, fold=ta.SAME)
    inside = ta.NOT_SPACE[data]
    starts, ends = ta.run_bounds(data != 10, offsets)
    filled = np.concatenate([[0], np.cumsum(inside)])
    lines = filled[ends] > filled[starts]
    starts, ends = starts[lines], ends[lines]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    again, _ = repeated(line_text, ta.run_hashes(data, starts, ends))
    windows, at = ta.rolling(words.text, words.hash, 3)
    _, shared = repeated(words.text[at], windows)
    covered = np.zeros(len(words.text), bool)
    for shift in range(3):
        covered[at[shared] + shift] = True
    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    }


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash bucket of every word and word pair."""
    words = ta.find_words(data, offsets)
    pairs, at = ta.rolling(words.text, words.hash, 2)
    grams = np.concatenate([words.hash, pairs]) % np.uint64(BUCKETS)
    return np.concatenate([words.text, words.text[at]]), grams.astype(np.int64)


def gram_scores(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text's n-grams; 0 without words."""
    text, grams = gram_buckets(data, offsets)
    n = len(offsets) - 1
    return np.bincount(text, ratios[grams], n) / np.maximum(np.bincount(text, minlength=n), 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with ``quality``: null where a document is not among about ``limit`` hash-chosen labelled ones."""
    known = labels.where("doc_id is not null and quality is not null")
    chosen = (bounded_sample(known, known.count(), limit, "doc_id")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")


def likeness_ratios(sample: DataFrame) -> np.ndarray:
    """Log ratio of trusted to overall frequency per bucket, from all documents.

    Without trusted documents every ratio is 0.
    """
    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = np.array(batch.column(1).fill_null(0)) == 1
            for row, data, offsets in ta.slices(batch.column(0)):
                text, grams = gram_buckets(data, offsets)
                counts[0] += np.bincount(grams, minlength=BUCKETS)
                counts[1] += np.bincount(grams[trusted[row + text]], minlength=BUCKETS)
        used = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                              ["bucket", "overall", "trusted"])

    found = (sample.select("text", "quality").mapInArrow(count, "bucket long, overall long, trusted long")
             .groupBy("bucket").agg(F.sum("overall").alias("overall"), F.sum("trusted").alias("trusted"))
             .toPandas())
    counts = np.ones((2, BUCKETS))
    counts[:, found["bucket"].to_numpy(np.int64)] += found[["overall", "trusted"]].to_numpy(float).T
    if counts[1].sum() == BUCKETS:
        return np.zeros(BUCKETS)
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return logs[1] - logs[0]


def choose_threshold(sample: DataFrame, ratios: np.ndarray) -> float:
    """Score that best parts trusted from rejected labelled documents.

    It always keeps ``CLEAN_KEPT`` of the trusted ones; without labels of both kinds it
    keeps everything.
    """
    def score(batches):
        for batch in batches:
            scores = [gram_scores(data, offsets, ratios) for _, data, offsets in ta.slices(batch.column(0))]
            bins = np.floor(np.concatenate([np.zeros(0), *scores]) / SCORE_STEP).astype(np.int64)
            yield pa.record_batch([pa.array(bins), batch.column(1)], ["bin", "quality"])

    bins = (sample.where("quality is not null").select("text", F.col("quality").cast("int"))
            .mapInArrow(score, "bin long, quality int").groupBy("bin").agg(
                F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
            .toPandas().sort_values("bin"))
    good, bad = bins["good"].to_numpy(float), bins["bad"].to_numpy(float)
    if not good.sum() or not bad.sum():
        return -np.inf
    lost = (np.cumsum(good) - good) / good.sum()
    caught = (np.cumsum(bad) - bad) / bad.sum()
    allowed = lost <= 1 - CLEAN_KEPT
    return float(bins["bin"].to_numpy()[np.argmax(np.where(allowed, caught - lost, -1))] * SCORE_STEP)


def learned_rules(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Log ratio per bucket and the lowest score to keep."""
    small_text_batches(docs)
    sample = labelled_sample(docs, labels)
    ratios = likeness_ratios(sample)
    return ratios, choose_threshold(sample, ratios)


def verdicts(texts: pa.Array, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Measures, ``score``, ``base_failed`` and ``kept`` of every text."""
    parts = [text_measures(data, offsets) | {"score": gram_scores(data, offsets, ratios)}
             for _, data, offsets in ta.slices(texts)]
    out = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    out["base_failed"] = (out["n_words"] < 50) | (out["n_repeat_words"] * 100 > out["n_words"] * 50)
    out["kept"] = ~out["base_failed"] & (out["score"] >= threshold)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure and judge every document of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality`` 1 for trusted) teaches what trusted text looks like.
    Returns one row per row of ``docs``: ``doc_id``, the counts of ``text_measures``,
    ``score``, ``base_failed`` (under 50 words, or over half of them in repeated
    3-word windows) and ``kept``.  Null and blank texts have no words and fail.
    """
    rules = learned_rules(docs, labels)

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                found = verdicts(batch.column(1), *rules)
                yield pa.record_batch([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "score double, base_failed boolean, kept boolean")


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose own text ``judge_quality`` keeps, whatever their ids."""
    rules = learned_rules(docs, labels)
    at = docs.columns.index("text")

    def choose(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(verdicts(batch.column(at), *rules)["kept"]))

    return docs.mapInArrow(choose, docs.schema)
