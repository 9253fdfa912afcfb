"""Exact Jaccard similarity join of documents on word n-grams, returned as linked groups.

Shingles are put in one global order, frequent ones last.  Two sets that are
similar enough must share something near the front of that order:

* small sets list every 2-element subset of their front part; equal subsets meet;
* large sets scan the inverted lists of single shingles of their front part.

The size between small and large is chosen by the cost of both ways.  Each entry
carries how many of the set's own shingles precede it, which bounds the overlap
still possible, so most meetings end without a comparison.  What remains is
compared exactly on the whole sets.

A list is never expanded into all its pairs: members are first compared with the
list's most typical member, and then only across groups that are still apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm import text_arrays as ta
from marketflow.llm.tables import Scratch, components, keep, perhaps_in, small_text_batches

TABLE_BITS = 22          # slots of the frequency table: 4 MB when broadcast, whatever the corpus
TABLE_PARTS = 64         # parts in which the tables of all tasks are added up
ADDED_AT_ONCE = 256      # tables added up by one task
SMALLEST_LINKED = 2      # smaller sets can only be linked with equal ones
SIZE_STEPS = 12          # size classes per factor e: neighbouring classes differ by 9 %
SMALL_LIMIT = 64         # subsets never pay off for larger sets


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``n``-word shingle hashes of each text; a shorter text is one shingle."""
    for _, data, offsets in ta.slices(texts):
        words = ta.find_words(data, offsets)
        hashes, at = ta.rolling(words.text, words.hash, n)
        count = np.bincount(words.text, minlength=len(offsets) - 1)
        first = np.cumsum(count) - count
        cut = np.searchsorted(words.text[at], np.arange(len(offsets)))
        weights = ta.powers(n + 1)[1:]
        for i, words_here in enumerate(count):
            if words_here >= n:
                yield np.unique(hashes[cut[i]:cut[i + 1]])
            elif words_here:
                part = words.hash[first[i]:first[i] + words_here]
                yield ta.mix(np.array([(part * weights[:words_here]).sum() + np.uint64(words_here)]))
            else:
                yield np.zeros(0, np.uint64)


def shortest_overlap(size: int, percent: int) -> int:
    """Fewest shared shingles that a set of ``size`` needs with any partner."""
    return -(-percent * size // 100)


def frequency_table(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log2 frequency per hash slot, rounded up, and how many sets have each small size.

    Every task counts its shingles in a table of fixed size and hands it on in compressed
    parts, which are added up part by part.  The table only decides the order of shingles; any
    table gives the same links, but passages that many documents share must come late.
    """
    slots = 1 << TABLE_BITS

    def count(batches):
        table, sizes = np.zeros(slots, "<u4"), np.zeros(SMALL_LIMIT, "<u4")
        for batch in batches:
            for _, data, offsets in ta.slices(batch.column(0)):
                words = ta.find_words(data, offsets)
                hashes, at = ta.rolling(words.text, words.hash, n)
                np.add.at(table, (hashes & np.uint64(slots - 1)).astype(np.int64), 1)
                per_text = np.bincount(words.text[at], minlength=len(offsets) - 1)
                sizes += np.bincount(per_text[per_text < SMALL_LIMIT], minlength=SMALL_LIMIT).astype("<u4")
        parts = [*np.split(table, TABLE_PARTS), sizes]
        yield pa.record_batch([
            pa.array(range(len(parts)), pa.int32()),
            pa.array([TaskContext.get().partitionId() // ADDED_AT_ONCE] * len(parts), pa.int32()),
            pa.array([zlib.compress(part.astype("<u8").tobytes(), 1) for part in parts], pa.binary()),
        ], ["part", "turn", "counts"])

    def add_up(rows):
        total = sum(np.frombuffer(zlib.decompress(counts), "<u8") for counts in rows["counts"])
        return rows.head(1).assign(counts=[zlib.compress(total.tobytes(), 1)])

    schema = "part int, turn int, counts binary"
    found = (docs.select("text").mapInArrow(count, schema)
             .groupBy("part", "turn").applyInPandas(add_up, schema)
             .groupBy("part").applyInPandas(add_up, schema).collect())
    parts = {row.part: np.frombuffer(zlib.decompress(row.counts), "<u8") for row in found}
    if not parts:
        return np.zeros(slots, np.uint8), np.zeros(SMALL_LIMIT)
    counts = np.concatenate([parts[i] for i in range(TABLE_PARTS)])
    return np.ceil(np.log2(counts + 1.0)).astype(np.uint8), parts[TABLE_PARTS]


def small_boundary(sizes: np.ndarray, percent: int, scan_cost: float = 2.0) -> int:
    """Size below which listing 2-element subsets costs less than scanning inverted lists.

    A subset costs one row.  A scanned shingle costs ``scan_cost`` rows: its own and
    the chance meetings in its list.  Sets just below the boundary need both ways,
    because their partners may lie above it.
    """
    best, best_cost = 0, math.inf
    for boundary in range(SMALL_LIMIT):
        cost = 0.0
        for size in range(SMALLEST_LINKED, SMALL_LIMIT):
            front = size - shortest_overlap(size, percent) + 1
            if size < boundary:
                cost += sizes[size] * front * (front + 1) / 2
            if size >= shortest_overlap(boundary, percent):
                cost += sizes[size] * front * scan_cost
        if cost < best_cost:
            best, best_cost = boundary, cost
    return best


def front_entries(shingles: np.ndarray, levels: np.ndarray, boundary: int,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys a set is looked up by, with the number of its shingles each key skips."""
    size = len(shingles)
    if size < SMALLEST_LINKED:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    front = size - shortest_overlap(size, percent) + 1
    level = levels[(shingles & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
    order = (level << np.uint64(57)) | (shingles >> np.uint64(7))
    take = min(front + 1, size)
    order = np.sort(np.partition(order, take - 1)[:take])
    keys, skipped = [], []
    if size < boundary:
        i, j = np.triu_indices(take, 1)
        keys.append(ta.mix(order[i] * ta.BASE + ta.mix(order[j])))
        skipped.append(j - 1)
    if size >= shortest_overlap(boundary, percent):
        keys.append(order[:front])
        skipped.append(np.arange(front))
    return np.concatenate(keys), np.concatenate(skipped)


def set_id(shingles: np.ndarray) -> int:
    """64-bit fingerprint of a set."""
    total = np.add.reduce(ta.mix(shingles + ta.BASE)) + np.uint64(len(shingles))
    return int(ta.mix(np.array([total], np.uint64)).view(np.int64)[0])


def described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, fingerprint and the lookup entries of its set."""
    levels, sizes = frequency_table(docs, n)
    boundary = small_boundary(sizes, percent)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def describe(batches):
        for batch in batches:
            size, ids, keys, skipped = [], [], [], []
            for shingles in shingle_sets(batch.column(1), n):
                size.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                key, skip = front_entries(shingles, shared.value, boundary, percent)
                keys.append(key.view(np.int64))
                skipped.append(skip)
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.record_batch([
                batch.column(0), pa.array(size, pa.int64()), pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.concatenate(skipped), pa.int32())),
            ], ["doc_id", "n", "set", "keys", "skipped"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, set long, keys array<long>, skipped array<int>")


def needed(n, m, percent: int):
    """Shared shingles that sets of sizes ``n`` and ``m`` need to be linked."""
    return F.ceil(percent * (n + m) / F.lit(100.0 + percent) - 1e-9)


def may_link(a: str, b: str, percent: int):
    """Whether two entries that meet leave room for enough shared shingles."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    need = needed(n, m, percent)
    return ((F.col(f"{a}.set") != F.col(f"{b}.set"))
            & (n - F.col(f"{a}.skip") >= need) & (m - F.col(f"{b}.skip") >= need))


def fronts_allow(percent: int):
    """Whether the front parts ``p`` and ``q`` of two sets leave room for enough shared shingles.

    Up to the end of the shorter front every shingle of both sets is known, so those that
    only one set has there are missing from the overlap for good.
    """
    reach = F.least(F.array_max("p.keys"), F.array_max("q.keys"))
    both = F.size(F.array_intersect("p.keys", "q.keys"))
    alone = lambda side: F.size(F.filter(F.col(f"{side}.keys"), lambda k: k <= reach)) - both
    need = needed(F.col("p.n"), F.col("q.n"), percent)
    small = F.least("p.n", "q.n") < SMALL_LIMIT     # these may be looked up by subsets instead
    return small | ((F.col("p.n") - alone("p") >= need) & (F.col("q.n") - alone("q") >= need))


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, first: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set fingerprints whose whole sets are similar enough.

    ``first`` names one document of each set, so that copies are not moved.  The short front parts rule out most pairs, so few whole sets are moved.
    """
    scratch = Scratch()
    members = lambda df: df.select(F.col("a").alias("set")).union(df.select("b")).distinct()
    pairs = scratch.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                         .distinct(), "pairs")
    known = sets.select("doc_id", "set", "n", "keys").where("doc_id is not null")
    wanted = scratch.keep(members(pairs).join(first, "set").select("doc_id", "set"), "wanted")
    fronts = scratch.keep(perhaps_in(known, wanted, "doc_id").join(wanted, ["doc_id", "set"])
                          .groupBy("set").agg(F.min_by(F.struct("doc_id", "n", "keys"), "doc_id").alias("f"))
                          .select("set", "f.*"), "fronts")
    pairs = scratch.keep(pairs.join(fronts.alias("p"), F.col("a") == F.col("p.set"))
                         .join(fronts.alias("q"), F.col("b") == F.col("q.set"))
                         .where(fronts_allow(percent)).select("a", "b"), "pairs")
    holders = scratch.keep(fronts.select("doc_id", "set").join(members(pairs), "set"), "holders")

    def rebuild(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(1), n))
            ids = [set_id(s) if len(s) else None for s in found]
            ends = np.cumsum([0, *map(len, found)])
            flat = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.record_batch([
                batch.column(0), pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
            ], ["doc_id", "set", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    whole = scratch.keep(perhaps_in(texts, holders, "doc_id", rebuild, "doc_id long, set long, shingles array<long>")
                         .join(holders, ["doc_id", "set"]).select("set", "shingles"), "sets")
    left = whole.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    right = whole.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    links = keep(pairs.join(left, "a").join(right, "b")
                 .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
                 .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * percent)
                 .select("a", "b").distinct(), "verified")
    scratch.clear()
    return links


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a word ``n``-gram Jaccard similarity of at least ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable over links.  A-Z is lower-cased, words end at
    ASCII white space.  A text with fewer than ``n`` words is one shingle; null and
    blank texts have none and are linked with nothing.  Rows without ``doc_id``
    stay, with a null ``component_id``.  Repeated rows are linked with each other.
    """
    small_text_batches(docs)
    sets = keep(described(docs, n, percent), "shingles")
    named = sets.where("doc_id is not null and set is not null")
    # Equal sets are one from here on: few rows but the first of each set are looked up or moved.
    first = keep(named.groupBy("set").agg(F.min("doc_id").alias("doc_id")), "first_rows")
    entries = perhaps_in(named, first, "doc_id").select("set", "n", F.explode(F.arrays_zip("keys", "skipped")).alias("z")).select(
        F.col("z.keys").alias("key"), "set", F.col("n").cast("int").alias("n"), F.col("z.skipped").alias("skip"))
    # A window finds the lists with several sets while moving the entries only once.
    same_key = Window.partitionBy("key")
    entries = keep(entries.withColumn("lo", F.min("set").over(same_key)).withColumn("hi", F.max("set").over(same_key))
                   .where("lo <> hi").select("key", "set", "n", "skip").distinct(), "entries")

    # Members against the most typical member of each list: the one with the fewest rarer shingles.
    hubs = entries.groupBy("key").agg(F.min(F.struct("skip", "set", "n")).alias("h")).select("key", "h.*")
    pairs = entries.alias("e").join(hubs.alias("h"), "key").where(may_link("e", "h", percent)).select(
        F.col("e.set").alias("a"), F.col("h.set").alias("b"))
    links = verified(pairs, docs, sets, first, n, percent)
    groups = components(links)

    # Members still apart from the list's main group, against members of other groups whose
    # size leaves room for a link.
    placed = keep(entries.join(groups, entries["set"] == groups["node"], "left").select(
        "key", "set", "n", "skip", F.coalesce("root", "set").alias("root")), "placed")
    main = placed.groupBy("key").agg(
        F.min_by("root", F.struct("skip", "set")).alias("main"), F.min("root").alias("lo"),
        F.max("root").alias("hi")).where("lo <> hi").select("key", "main")
    mixed = keep(placed.join(main, "key"), "mixed")
    size_class = lambda size: F.floor(F.log(size.cast("double")) * SIZE_STEPS)
    largest = F.least(F.floor(F.col("n") * 100 / percent),
                      F.floor((F.col("n") - F.col("skip")) * (100 + percent) / percent) - F.col("n"))
    smallest = F.ceil(F.col("n") * percent / 100)
    apart = (mixed.where("root <> main").where(largest >= smallest)
             .withColumn("class", F.explode(F.sequence(size_class(smallest), size_class(largest)))))
    others = mixed.withColumn("class", size_class(F.col("n")))
    rest = apart.alias("x").join(others.alias("y"), ["key", "class"]).where(
        (F.col("x.root") != F.col("y.root")) & may_link("x", "y", percent)).select(
        F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    more = verified(rest, docs, sets, first, n, percent)
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    placed = keep(sets.select("doc_id", "n", "set").join(groups, sets["set"] == groups["node"], "left").select(
        "doc_id", "n", F.coalesce("root", "set").alias("root")), "members")
    first = keep(placed.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")).where("members > 1"), "firsts")
    return placed.join(first, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("component_id"))
