"""Score documents for toxicity by their most toxic passages.

Words and their stems get log-odds between toxic and clean labelled documents under a
Dirichlet prior; stems catch inflected forms that training never saw.
A linear scan finds every passage whose score no neighbouring words could raise, and
extreme-value statistics tell how surprising such passages are for the length of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm import text_arrays as ta
from marketflow.llm.tables import bounded_sample, keep, small_text_batches

LABELLED_ROWS = 30_000     # at most about so many labelled documents train the scores
SLOTS = 1 << 20            # hash slots of words and stems; the score table takes 4 MB
STEMS = (4, 5, 6, 7, 8)    # bytes of a word that count as its stem
PRIOR = 500.0              # strength of the prior, in words per class
LEAST = 0.5                # prior count of even the rarest word
CERTAIN = 4.0              # standard errors by which log-odds must exceed zero
CLEAR = 1.0                # log-odds that count for nothing, since many harmless words have them
REST = -0.25               # score of every other word, which ends passages
EULER = 0.5772


class ToxicModel(NamedTuple):
    """Score of each hash slot (0: none) and the calibration of passage scores."""

    slots: np.ndarray
    scale: float = 1.0
    level: float = 0.0
    cut: float = 1.0


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Text number of every word, and for words and each stem length the words that have one and their slots."""
    words = ta.find_words(data, offsets, ta.ALNUM)
    slot = lambda hashes: (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    found = [(np.arange(len(words.text)), slot(words.hash))]
    folded = ta.LOWER[data]
    for size in STEMS:
        at = np.flatnonzero(words.end - words.start > size)
        start = words.start[at]
        found.append((at, slot(ta.mix(ta.run_hashes(folded, start, start + size)))))
    return words.text, found


def passages(places: np.ndarray, scores: np.ndarray, rest: float = REST) -> list[float]:
    """Scores of all maximal passages, given the places and scores of the positive words.

    Every word in between scores ``rest``.  Each passage keeps the running total before and
    after it; a new one joins the nearest earlier passage that started lower and ended lower.
    Each passage also keeps the number of the nearest one before it that started lower, so that the
    search skips all between and takes linear time in total.
    """
    found: list[tuple[float, float, int]] = []
    total, at = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        low = total + rest * (place - at - 1)
        total, at = low + score, place
        high, j = total, len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][2]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, j))
                break
            low, _, before = found[j]
            del found[j:]
            j = before
    return [high - low for low, high, _ in found]


def surprise(data: np.ndarray, offsets: np.ndarray, model: ToxicModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: how surprising its passages are together, its best passage's score, its words.

    By extreme-value theory a clean text of n words has about n * exp(level - scale * s)
    passages scoring s or more; the surprise adds up the negative logarithms that are positive.
    """
    texts, found = word_slots(data, offsets)
    n = len(offsets) - 1
    count = np.bincount(texts, minlength=n)
    total, best = np.zeros(n), np.zeros(n)
    score = np.zeros(len(texts))
    for at, slot in found:
        score[at] = np.maximum(score[at], model.slots[slot])
    hits = np.flatnonzero(score)
    for part in np.split(hits, np.flatnonzero(np.diff(texts[hits])) + 1) if len(hits) else []:
        i = texts[part[0]]
        scores = np.array(passages(part, score[part]))
        best[i] = scores.max()
        total[i] = np.maximum(model.scale * scores - model.level - np.log(count[i]), 0).sum()
    return total, best, count


def word_odds(labelled: DataFrame) -> ToxicModel:
    """Scores of words and stems that significantly more toxic documents use than clean ones.

    A word counts once per text, so one text that repeats it proves little.  Log-odds are smoothed by a Dirichlet prior in proportion to overall frequency; the score is
    their lower confidence bound, so rare words need clear evidence.
    """
    def count(batches):
        counts = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            toxic = np.array(batch.column(1)) == 1
            for row, data, offsets in ta.slices(batch.column(0)):
                texts, found = word_slots(data, offsets)
                for at, slot in found:
                    text, slot = np.divmod(np.unique(texts[at] * SLOTS + slot), SLOTS)
                    np.add.at(counts[0], slot, 1)
                    np.add.at(counts[1], slot[toxic[row + text]], 1)
        used = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                              ["slot", "n", "bad"])

    counts = keep(labelled.select("text", "toxic").mapInArrow(count, "slot long, n long, bad long")
                  .groupBy("slot").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "odds")
    all_n, all_bad = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    prior = F.col("n") * (PRIOR / max(all_n, 1)) + LEAST
    bad, good = F.col("bad") + prior, F.col("n") - F.col("bad") + prior
    odds = F.log(bad / (all_bad + PRIOR - bad)) - F.log(good / (all_n - all_bad + PRIOR - good))
    error = F.sqrt(1 / bad + 1 / good)
    table = counts.select("slot", (odds - error - CLEAR).alias("score")).where(
        (odds > CERTAIN * error) & (odds - error > CLEAR)).toPandas()
    slots = np.zeros(SLOTS, np.float32)
    slots[table["slot"].to_numpy(np.int64)] = table["score"]
    return ToxicModel(slots)


def calibrated(model: ToxicModel, labelled: DataFrame) -> ToxicModel:
    """Fit the extreme-value law on clean labelled texts and the cut between both labels."""
    def measure(batches):
        for batch in batches:
            for row, data, offsets in ta.slices(batch.column(0)):
                total, best, count = surprise(data, offsets, model)
                yield pa.record_batch([batch.column(1).slice(row, len(total)), pa.array(total), pa.array(best),
                                       pa.array(count)], ["toxic", "total", "best", "n"])

    def values():
        table = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(
            measure, "toxic int, total double, best double, n long").toPandas()
        return table[table["n"] > 0]

    table = values()
    clean = table[(table["toxic"] != 1)]
    if len(clean) < 2 or len(clean) == len(table):
        return model
    spread = clean["best"].std()
    scale = np.pi / np.sqrt(6) / spread if spread > 1e-9 else 1.0
    level = float((scale * clean["best"] - np.log(clean["n"])).mean() - EULER)
    model = model._replace(scale=float(scale), level=level)
    table = values().sort_values("total", ascending=False)
    toxic = (table["toxic"] == 1).to_numpy()
    total = table["total"].to_numpy()
    right = np.cumsum(np.where(toxic, 1, -1))
    ends = np.append(total[1:] < total[:-1], True) & (total > 0)
    if not ends.any():
        return model
    at = int(np.argmax(np.where(ends, right, -len(right))))
    below = total[at + 1] if at + 1 < len(total) else 0.0
    return model._replace(cut=float((total[at] + below) / 2))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (``doc_id``, ``text``), learnt from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  Returns one row per row of ``docs``: ``doc_id`` and
    ``score`` between 0 and 1; 0.5 and more means toxic.  Texts without toxic words, null and
    empty ones included, score 0, and so does everything when no toxic label is given.
    """
    small_text_batches(docs)
    known = labels.where("doc_id is not null and toxic is not null")
    chosen = (bounded_sample(known, known.count(), LABELLED_ROWS, "doc_id")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labelled = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = calibrated(word_odds(labelled), labelled)

    def score(batches):
        for batch in batches:
            for row, data, offsets in ta.slices(batch.column(1)):
                total, *_ = surprise(data, offsets, model)
                yield pa.record_batch([batch.column(0).slice(row, len(total)), pa.array(total / (total + model.cut))],
                                      ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
