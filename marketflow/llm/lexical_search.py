"""Ranked search for words over bit-sliced signatures of documents.

The index holds documents in blocks.  A block is a bit matrix with one column per document; a word sets three bits
of its documents' columns, so the rows of its bits, combined, tell where it may occur.  Words that occur at
least twice, four and eight times are entered again under keys of their own.  Adding up the weights of
these slices bounds every document's score from above.  A search scores the most promising documents exactly, and then
every document whose bound reaches the lowest of the best scores found; no other one can be among the results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.tables import keep, small_text_batches
from marketflow.llm.text_arrays import ALNUM, find_words, mix, slices

TIMES = (1, 2, 4, 8)             # a word is entered once for each of these counts it reaches
HASHES = 3                       # bits per entry
BITS_PER_ENTRY = 16              # rows of a block for each entry of its fullest document
BLOCK_BITS = 1 << 25             # bounds the matrix of one block
BLOCK_DOCUMENTS = 256
SLICE_BYTES = 1 << 20
ITEM_BLOCK = 1_000               # about as many items are searched for in one pass over the index
SCALE = 1_000_000_000

INDEX = "row array<bigint>, words array<int>, most array<int>, height int, bits binary"


def row_key(docs: DataFrame):
    """Tells rows apart by id and text; equal rows share a key and are found together."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of every text: text number (rising), hash of the word and how often it occurs."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first, data, offsets in slices(texts, SLICE_BYTES):
        words = find_words(data, offsets, ALNUM)
        order = np.lexsort((words.hash, words.text))
        text, term = words.text[order], words.hash[order]
        starts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])][:len(text)])
        parts.append((text[starts] + first, term[starts], np.diff(starts, append=len(text))))
    return tuple(np.concatenate(column) for column in zip(*parts))


def entry_rows(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """Rows of the bits of each word, for its occurrence ``TIMES[level]``; ``height`` is a power of two."""
    key = mix(terms + np.uint64(level))
    return np.stack([(key >> np.uint64(21 * i)) & np.uint64(height - 1) for i in range(HASHES)]).astype(np.int64)


def signature_blocks(rows: np.ndarray, text: np.ndarray, terms: np.ndarray, times: np.ndarray):
    """Index rows for some documents with words; documents with about as many entries share a block."""
    entries = sum(np.bincount(text[times >= least], minlength=len(rows)) for least in TIMES)
    lengths = np.bincount(text, times, minlength=len(rows)).astype(np.int32)
    most = np.zeros(len(rows), np.int32)
    np.maximum.at(most, text, times.astype(np.int32))
    heights = 1 << np.ceil(np.log2(np.maximum(entries, 4) * BITS_PER_ENTRY)).astype(np.int64)
    heights[entries == 0] = 0
    for height in np.unique(heights[heights > 0]).tolist():
        alike = np.flatnonzero(heights == height)
        width = min(max(BLOCK_BITS // height, 1), BLOCK_DOCUMENTS)
        for docs in np.split(alike, range(width, len(alike), width)):
            column = np.full(len(rows), -1)
            column[docs] = np.arange(len(docs))
            here = column[text] >= 0
            bits = np.zeros((height, len(docs)), bool)
            for level, least in enumerate(TIMES):
                chosen = here & (times >= least)
                bits[entry_rows(terms[chosen], level, height), column[text[chosen]]] = True
            yield rows[docs], lengths[docs], most[docs], height, np.packbits(bits, axis=1).tobytes()


def build_index(docs: DataFrame) -> DataFrame:
    """Signatures of all documents with a word, written once; searches for any words can use them.

    Null and empty texts have no words and are left out.
    """
    small_text_batches(docs)

    def build(batches):
        types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
        for batch in batches:
            for block in signature_blocks(batch.column(0).to_numpy(), *text_terms(batch.column(1))):
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(block, types)],
                                                 ["row", "words", "most", "height", "bits"])

    return keep(docs.select(row_key(docs).alias("row"), "text").mapInArrow(build, INDEX), "signatures")


class Items:
    """The words of some search items with their weights, as arrays that tasks share."""

    def __init__(self, texts: list[str | None]):
        self.item, words, self.times = text_terms(pa.array(texts, pa.string()))
        self.terms, self.term = np.unique(words, return_inverse=True)
        self.number = len(texts)
        self.starts = np.searchsorted(self.item, np.arange(self.number + 1))

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set the weight of every word from the number of documents that hold it."""
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        self.weight = self.times * weight[self.term]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Add up ``values`` (a row per word) over the words of each item."""
        out = np.zeros((self.number, values.shape[1]), np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            out[filled] = np.add.reduceat(values[self.term] * self.weight[:, None], self.starts[filled])
        return out

    def total(self, item: int, values: np.ndarray) -> int:
        """The same for one item and one value per word."""
        own = slice(self.starts[item], self.starts[item + 1])
        return int(values[self.term[own]] @ self.weight[own])


def document_length(words, documents: int, total: int):
    """A document's length term: 100 for one of average length."""
    return 75 + 25 * words * documents // max(total, 1)


def saturated(times, long):
    """What ``times`` occurrences of a word count for in a document of length term ``long``."""
    return SCALE * times // (1000 * times + 12 * long)


def score_bounds(block: dict, items: Items, documents: int, total: int) -> np.ndarray:
    """No document of the block scores higher for an item than this: one row per item, one column per document."""
    columns = len(block["row"])
    bits = np.frombuffer(block["bits"], np.uint8).reshape(block["height"], -1)
    long = document_length(np.array(block["words"], np.int64), documents, total)
    most = np.array(block["most"], np.int64)
    worth = np.zeros((len(items.terms), columns), np.int32)
    below = np.zeros(columns, np.int64)
    some, found = np.arange(len(items.terms)), np.uint8(255)
    for level in range(len(TIMES)):
        # A word that occurs four times also has the entries for one and two.
        for rows in entry_rows(items.terms[some], level, block["height"]):
            found = found & bits[rows]
        held = found.any(axis=1)
        some, found = some[held], found[held]
        top = np.minimum(most, TIMES[level + 1] - 1) if level + 1 < len(TIMES) else most
        reached = np.maximum(saturated(top, long), below)
        worth[some] += np.unpackbits(found, axis=1, count=columns) * (reached - below).astype(np.int32)
        below = reached
    return items.totals(worth)


def term_spread(docs: DataFrame, items: Items) -> np.ndarray:
    """In how many documents each word of the items occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(items.terms)

    def count(batches):
        terms = shared.value
        for batch in batches:
            holding = np.zeros(len(terms), np.int64)
            for _, data, offsets in slices(batch.column(0)):
                words = find_words(data, offsets, ALNUM)
                place = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
                known = terms[place] == words.hash if len(terms) else np.zeros(len(place), bool)
                pairs = np.unique(words.text[known] * len(terms) + place[known])
                holding += np.bincount(pairs % max(len(terms), 1), minlength=len(terms))
            some = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(items.terms), np.int64)
    for row in counts.collect():
        out[row.term] = row.n
    return out


def exact_scores(docs: DataFrame, wanted: DataFrame, shared, documents: int, total: int) -> DataFrame:
    """Scores of documents for items: ``wanted`` names a document's ``row`` and its array of ``items``."""
    def score(batches):
        items = shared.value
        for batch in batches:
            text, words, counts = text_terms(batch.column(1))
            place = np.minimum(np.searchsorted(items.terms, words), max(len(items.terms) - 1, 0))
            known = items.terms[place] == words if len(items.terms) else np.zeros(len(words), bool)
            lengths = document_length(np.bincount(text, counts, minlength=batch.num_rows).astype(np.int64), documents, total)
            worth = saturated(counts, lengths[text])
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            values = np.zeros(len(items.terms), np.int64)
            out = []
            for at, (doc, wanted_items) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                own = np.arange(bounds[at], bounds[at + 1])[known[bounds[at]:bounds[at + 1]]]
                values[place[own]] = worth[own]
                out += [(item, doc, value) for item in wanted_items if (value := items.total(item, values)) > 0]
                values[place[own]] = 0
            item, doc, scores = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(scores, pa.int64())],
                                             ["item", "doc_id", "score"])

    texts = docs.withColumn("row", row_key(docs)).join(wanted, "row")
    return texts.select("doc_id", "text", "items").mapInArrow(score, "item int, doc_id long, score long")


def best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, index: DataFrame, rows: list, k: int) -> DataFrame:
    """The ``k`` best documents for each item of one block."""
    spark = docs.sparkSession
    documents, total = index.agg(F.sum(F.size("words")), F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    documents, total = documents or 0, total or 0
    items = Items([row.text for row in rows])
    items.weigh(documents, term_spread(docs, items))
    shared = spark.sparkContext.broadcast(items)

    def promising(batches):
        """The documents with the highest bounds for each item, of all that one task sees."""
        items = shared.value
        top = np.zeros((items.number, 0), np.int64)
        ids = np.zeros((items.number, 0), np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                bounds = np.hstack([top, score_bounds(block, items, documents, total)])
                both = np.hstack([ids, np.broadcast_to(np.array(block["row"]), (items.number, len(block["row"])))])
                order = np.argsort(-bounds, axis=1, kind="stable")[:, :k]
                top, ids = np.take_along_axis(bounds, order, 1), np.take_along_axis(both, order, 1)
        number = np.repeat(np.arange(items.number, dtype=np.int32), top.shape[1])
        keep_some = top.ravel() > 0
        yield pa.RecordBatch.from_arrays([pa.array(number[keep_some]), pa.array(ids.ravel()[keep_some]),
                                          pa.array(top.ravel()[keep_some])], ["item", "row", "bound"])

    firsts = index.mapInArrow(promising, "item int, row long, bound long")
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "row")
    seeds = (firsts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
             .groupBy("row").agg(F.collect_set("item").alias("items")))
    found = best(exact_scores(docs, F.broadcast(keep(seeds, "seeds")), shared, documents, total), k)
    least = np.ones(items.number, np.int64)
    for row in found.where(F.col("rank") == k).select("item", "score").collect():
        least[row.item] = row.score

    def reaching(batches):
        """All documents whose bound reaches the lowest of the best scores so far."""
        items = shared.value
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                item, column = np.nonzero(score_bounds(block, items, documents, total) >= least[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(np.array(block["row"])[column])],
                                                 ["item", "row"])

    candidates = keep(index.mapInArrow(reaching, "item int, row long").groupBy("row")
                      .agg(F.collect_set("item").alias("items")), "candidates")
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "item int, item_id long")
    return (best(exact_scores(docs, candidates, shared, documents, total), k).join(F.broadcast(names), "item")
            .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, equal scores by rising ``doc_id``.

    Words are runs of digits, A-Z, a-z and characters beyond ASCII; only A-Z are lower-cased.  Rows of ``docs`` are ranked one by one,
    also repeated ones and those without ``doc_id``, which come first among equal scores.  Documents that share no
    word with an item are not returned for it, nor are null or empty texts.  Equal rows of ``items`` count once.
    Items are searched for in blocks, so each broadcast holds the words of about ``ITEM_BLOCK`` items.
    """
    docs = docs.select("doc_id", "text")
    index = build_index(docs)
    rows = items.select("item_id", "text").distinct()
    blocks = max(math.ceil(rows.count() / ITEM_BLOCK), 1)
    numbered = keep(rows.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "items")
    out = None
    for block in range(blocks):
        chosen = numbered.where(F.col("block") == block).collect()
        part = search_block(docs, index, chosen, k)
        out = part if out is None else out.unionByName(keep(part, "found"))
    return out
