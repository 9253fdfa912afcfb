"""Phrases of two to four words that occur together more often than their parts suggest.

Every phrase is known by two Rabin-Karp fingerprints, taken from prefix polynomials over the words of a batch of texts.
Longer phrases are only counted where both shorter phrases inside them are frequent.  The counts carry the first and last
document a phrase was seen in; texts are cut out there for frequent phrases only, which also shows whether
two phrases share a fingerprint.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.tables import keep, small_text_batches
from marketflow.llm.text_arrays import LOWER, mix, run_bounds, slices

LONGEST = 4
SLICE_BYTES = 1 << 17     # keeps the arrays of a slice in the processor's cache
# Characters that end a piece of text, and those between the words of a piece.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~BREAKS
WORD[[0x20, 0x09]] = False
LETTERS = LOWER.astype(np.uint64) + np.uint64(1)

SLOTS_PER_PHRASE = 32
LEAST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 29    # 128 KB to 64 MB when broadcast
SLOT_PART = 1 << 15                           # slots of one bitmap of Spark's bitmap functions

COUNTS = "lang string, mark long, check long, times long, first long, last long"
TEXTS = ("lang string, mark long, check long, phrase string, words int, "
         "cuts array<struct<k:int,left_mark:long,left_check:long,right_mark:long,right_check:long>>, "
         "inner array<struct<mark:long,check:long>>")
KEY = ["lang", "mark", "check"]


@functools.lru_cache(maxsize=16)
def base_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse, so that they can be divided out again."""
    steps = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), size, axis=1)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


class Polynomial:
    """Fingerprints of runs of values, each from two places of one cumulative sum."""

    def __init__(self, values: np.ndarray, base: int):
        steps, self.back = base_powers(base, 1 << len(values).bit_length())
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * steps[:len(values)], dtype=np.uint64, out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


class Phrases:
    """The words of some texts and the fingerprints of all phrases of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seed: int, bits: int = 64):
        self.start, self.end = run_bounds(WORD[data], offsets)
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        piece = np.cumsum(BREAKS[data], dtype=np.int32)[self.start]
        self.same = (np.diff(piece) == 0) & (np.diff(self.text) == 0)   # whether the next word follows in the same piece
        letters, *bases = [int(x) | 1 for x in mix(np.arange(3 * seed + 1, 3 * seed + 4, dtype=np.uint64))]
        words = Polynomial(LETTERS[data], letters).runs(self.start, self.end)
        self.polynomials = [Polynomial(words, base) for base in bases]
        self.shift = np.uint64(64 - bits)

    def places(self, n: int) -> np.ndarray:
        """Numbers of the words at which a phrase of ``n`` words begins."""
        count = max(len(self.text) - n + 1, 0)
        whole = np.ones(count, bool)
        for step in range(n - 1):
            whole &= self.same[step:step + count]
        return np.flatnonzero(whole)

    def marks(self, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Both fingerprints of the phrases of ``n`` words that begin at words ``at``."""
        return tuple((p.runs(at, at + n) >> self.shift).astype(np.int64) for p in self.polynomials)


def frequent_slots(spark, phrases: DataFrame):
    """Broadcast bitmap of the phrases' fingerprints.  It misses none; with very many phrases it lets others through."""
    slots = LEAST_SLOTS
    while slots < min(phrases.count() * SLOTS_PER_PHRASE, MOST_SLOTS):
        slots *= 2
    place = F.col("mark").bitwiseAND(slots - 1)
    found = phrases.select(place.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(SLOT_PART - 1)).alias("bits")).collect()
    bitmap = np.zeros((slots // SLOT_PART, SLOT_PART // 8), np.uint8)
    for row in found:
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(bitmap.ravel())


def may_hold(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    places = marks & (8 * len(bitmap) - 1)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(docs: DataFrame, lengths: tuple[int, ...], seed: int, bits: int, shorter=None) -> DataFrame:
    """How often each phrase of the given lengths occurs per language, with its smallest and largest document key.

    ``shorter`` is the bitmap of frequent phrases one word shorter than the shortest of ``lengths``.
    """
    def count(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy()
            lang = batch.column(1).dictionary_encode()
            codes, names = lang.indices.to_numpy(), lang.dictionary
            found = []
            for first, data, offsets in slices(batch.column(2), SLICE_BYTES):
                phrases = Phrases(data, offsets, seed, bits)
                if shorter is not None:
                    part = lengths[0] - 1
                    good = np.zeros(len(phrases.text), bool)
                    starts = phrases.places(part)
                    good[starts] = may_hold(shorter.value, phrases.marks(starts, part)[0])
                for n in lengths:
                    at = phrases.places(n)
                    if shorter is not None:
                        at = at[np.all([good[at + i] for i in range(n - part + 1)], axis=0)]
                    found.append((phrases.text[at] + first, *phrases.marks(at, n)))
            if not found:
                continue
            doc, mark, check = map(np.concatenate, zip(*found))
            # Equal phrases may end up apart here; the sum over all tasks joins them.
            order = np.argsort(mark ^ mix(codes.astype(np.uint64)).astype(np.int64)[doc])
            doc = doc[order]
            code, mark, check, row = codes[doc], mark[order], check[order], rows[doc]
            starts = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (check[1:] != check[:-1])
                                          | (code[1:] != code[:-1])][:len(order)])
            if len(starts):
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(code[starts])), pa.array(mark[starts]), pa.array(check[starts]),
                     pa.array(np.diff(starts, append=len(order))), pa.array(np.minimum.reduceat(row, starts)),
                     pa.array(np.maximum.reduceat(row, starts))], ["lang", "mark", "check", "times", "first", "last"])

    return docs.mapInArrow(count, COUNTS).groupBy(*KEY).agg(
        F.sum("times").alias("times"), F.min("first").alias("first"), F.max("last").alias("last"))


def phrase_texts(docs: DataFrame, counts: DataFrame, seed: int, bits: int) -> DataFrame:
    """The text of each counted phrase, as found in its first and last document, and the fingerprints of its parts."""
    pointers = (counts.select("mark", F.explode(F.array_distinct(F.array("first", "last"))).alias("row"))
                .groupBy("row").agg(F.collect_set("mark").alias("marks")))

    def cut_out(batches):
        for batch in batches:
            wanted, langs = batch.column(3), batch.column(1).to_pylist()
            for first, data, offsets in slices(batch.column(2), SLICE_BYTES):
                phrases = Phrases(data, offsets, seed, bits)
                lower = LOWER[data].tobytes()
                bounds = np.searchsorted(phrases.text, np.arange(len(offsets)))
                marks = {n: phrases.marks(np.arange(max(len(phrases.text) - n + 1, 0)), n) for n in range(1, LONGEST + 1)}
                whole = {n: phrases.places(n) for n in range(2, LONGEST + 1)}
                out, seen = [], set()
                for text in range(len(offsets) - 1):
                    asked = np.sort(np.array(wanted[first + text].as_py(), np.int64))
                    for n, at in whole.items():
                        at = at[np.searchsorted(at, bounds[text]):np.searchsorted(at, bounds[text + 1])]
                        near = np.minimum(np.searchsorted(asked, marks[n][0][at]), len(asked) - 1)
                        for i in at[asked[near] == marks[n][0][at]].tolist():
                            phrase = b" ".join(lower[phrases.start[j]:phrases.end[j]] for j in range(i, i + n))
                            name = (langs[first + text], int(marks[n][0][i]), int(marks[n][1][i]), phrase)
                            if name in seen:
                                continue
                            seen.add(name)
                            part = lambda j, m: (int(marks[m][0][j]), int(marks[m][1][j]))
                            out.append((*name[:3], phrase.decode(), n,
                                        [dict(zip(("k", "left_mark", "left_check", "right_mark", "right_check"),
                                                  (k, *part(i, k), *part(i + k, n - k)))) for k in range(1, n)],
                                        [dict(zip(("mark", "check"), part(i + j, m))) for m in range(2, n)
                                         for j in range(n - m + 1)]))
                if out:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    long = pa.int64()
    schema = pa.schema([("lang", pa.string()), ("mark", long), ("check", long), ("phrase", pa.string()), ("words", pa.int32()),
                        ("cuts", pa.list_(pa.struct([("k", pa.int32()), ("left_mark", long), ("left_check", long),
                                                     ("right_mark", long), ("right_check", long)]))),
                        ("inner", pa.list_(pa.struct([("mark", long), ("check", long)])))])
    found = docs.join(pointers, "row").select("row", "lang", "text", "marks").mapInArrow(cut_out, TEXTS)
    return found.dropDuplicates([*KEY, "phrase"]).join(counts.select(*KEY, "times"), KEY)


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000, held_percent: int = 80, seed: int = 0,
                      bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language by how seldom their parts occur apart.

    A-Z are lower-cased; texts end a piece at ``. , ; : ! ?`` and line breaks, and pieces are split at spaces and tabs.
    ``a`` counts a phrase's occurrences, at least ``least``, overlapping ones too; ``l`` and ``r`` count its parts at the weakest cut, whose
    ``score`` is 2,000,000 a / (l + r), rounded down.  A phrase is left out if a longer one around it occurs at least ``held_percent``
    percent as often.  ``n`` counts all words of the language.  A null ``lang`` is ``und``; null and empty texts count nothing; repeated rows
    count each time.  Should two phrases share both fingerprints, the search starts again with other ones; ``bits``
    shortens fingerprints to provoke that.
    """
    spark = docs.sparkSession
    small_text_batches(docs)
    texts = docs.select(F.xxhash64("doc_id", "lang", "text").alias("row"), F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = keep(count_phrases(texts, (1,), seed, bits), "words")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    single = words.where(F.col("times") >= least)
    pairs = keep(count_phrases(texts, (2,), seed, bits, frequent_slots(spark, single)).where(F.col("times") >= least), "pairs")
    longer = keep(count_phrases(texts, tuple(range(3, LONGEST + 1)), seed, bits, frequent_slots(spark, pairs))
                  .where(F.col("times") >= least), "longer")
    several = pairs.unionByName(longer)
    phrases = keep(phrase_texts(texts, several, seed, bits), "phrases")
    if phrases.count() > phrases.select(*KEY).distinct().count():
        return find_collocations(docs, least, top, held_percent, seed + 1, bits)

    counts = single.unionByName(several).select(*KEY, "times")
    part = lambda side, name: counts.select("lang", F.col("mark").alias(f"{side}_mark"), F.col("check").alias(f"{side}_check"),
                                            F.col("times").alias(name))
    exact = lambda column: F.col(column).cast("decimal(20,0)")   # products may need more than 64 bits
    cuts = (phrases.select(*KEY, F.col("times").alias("a"), F.inline("cuts"))
            .join(part("left", "l"), ["lang", "left_mark", "left_check"])
            .join(part("right", "r"), ["lang", "right_mark", "right_check"])
            .withColumn("whole", exact("l") + exact("r")).withColumn("double", exact("a") * 2_000_000)
            .withColumn("score", F.expr("double div whole")))
    weakest = cuts.groupBy(*KEY).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = (phrases.select("lang", F.col("times").alias("longer"), F.inline("inner"))
              .groupBy(*KEY).agg(F.max("longer").alias("longer")))
    held = exact("longer") * 100 >= exact("a") * held_percent
    chosen = (phrases.select(*KEY, "phrase", F.col("times").alias("a")).join(weakest, KEY).join(around, KEY, "left")
              .where(F.col("longer").isNull() | ~held)
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Most phrases fall away in sixty-four parts of each language, so that no task sorts a whole language.
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = chosen.withColumn("place", F.row_number().over(spread)).where(F.col("place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
