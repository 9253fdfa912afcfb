"""Nearest neighbours by randomly rotated one-bit codes and exact reranking.

Each vector is reduced to the signs of its rotated coordinates and two numbers.  From them
follow an estimate of every distance and a bound on its error; only vectors whose bound could
place them among the nearest are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.session import cpu_partitions

BLOCK_ROWS = 32_768       # vectors compared in one task at a time
BLOCK_QUERIES = 8_192     # queries held beside them
QUERY_STEP = 256          # queries estimated at once
WIDTH = 3.5               # error bounds span so many standard deviations


@lru_cache(maxsize=8)
def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance to the centre, and share of the direction that the signs keep."""
    away = vectors - centre
    norm = np.linalg.norm(away, axis=1)
    turned = (away / np.maximum(norm, 1e-30)[:, None]) @ rotation(vectors.shape[1])
    kept = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norm, np.maximum(kept, 1e-6)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact distance of the ``k`` nearest vectors of one block to each query."""
    size, centre = vectors.shape[1], vectors.mean(0)
    codes, norm, kept = encode(vectors, centre)
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    error = WIDTH * np.sqrt(np.maximum(1 - kept ** 2, 0)) / kept / np.sqrt(max(size - 1, 1))
    out = []
    for begin in range(0, len(queries), QUERY_STEP):
        part = queries[begin:begin + QUERY_STEP]
        away = part - centre
        reach = np.linalg.norm(away, axis=1)
        turned = (away / np.maximum(reach, 1e-30)[:, None]) @ rotation(size)
        cosine = (turned.astype(np.float32) @ signs.T) / kept
        spread = 2 * reach[:, None] * norm
        middle = reach[:, None] ** 2 + norm ** 2 - spread * cosine
        lowest, highest = middle - spread * error, middle + spread * error
        own = query_ids[begin:begin + QUERY_STEP, None] == ids
        highest[own] = np.inf
        place = min(k, len(ids)) - 1
        limit = np.partition(highest, place, axis=1)[:, place]
        for i, query in enumerate(part):
            near = np.flatnonzero((lowest[i] <= limit[i] + 1e-6) & ~own[i])
            distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], distance))[:k]
            out.append((np.full(len(best), query_ids[begin + i]), ids[near[best]], distance[best]))
    return tuple(np.concatenate(column) for column in zip(*out))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller ``vec_id``.  A query is not its own
    neighbour.  Null and zero vectors and those with null or non-finite components take no
    part; only vectors of the same length are compared.

    Vectors are dealt into blocks and every query visits every block, so a task holds a bounded
    number of both.
    """
    vector = F.col("embedding").cast("array<double>")
    clean = lambda df: df.where(F.col("vec_id").isNotNull()).select("vec_id", vector.alias("embedding")).where(
        usable(F.col("embedding"))).withColumn("length", F.size("embedding"))
    rows, asked = clean(vectors), clean(queries)
    blocks = max(cpu_partitions(vectors.sparkSession), -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", deal(blocks, 1)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", deal(query_blocks, 2)).withColumn("block", every(blocks))

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        part = lambda t: (t["vec_id"].to_numpy(), t["embedding"].combine_chunks().flatten().to_numpy(
            zero_copy_only=False).reshape(t.num_rows, -1))
        return pa.table([pa.array(c) for c in nearest_in_block(*part(left), *part(right), k)], names)

    keys = ["length", "block", "query_block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
