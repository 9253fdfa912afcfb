"""Written intermediate tables and connected components over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import run_dir
from marketflow.sources.sinks import write_table

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_TEXTS = 1_000      # texts handed to Python at once, where the session allows more
BITMAP_SLOTS = 1 << 25   # 4 MB when broadcast, whatever the number of ids
BITMAP_PART = 1 << 15    # slots of one bitmap of Spark's bitmap functions


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder every executor reaches and read it back.

    Later steps then restart from files when an executor is lost, and Spark
    knows the table's true size when it picks a join.
    """
    return write_table(df, run_dir(df.sparkSession, name))


class Scratch:
    """Written tables of one step, deleted together once its result is written."""

    def __init__(self) -> None:
        self.written: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``keep``, until ``clear``."""
        path = run_dir(df.sparkSession, name)
        self.written.append((df, path))
        return write_table(df, path)

    def clear(self) -> None:
        """Delete the tables written so far; nothing that is still to be computed may read them."""
        for df, path in self.written:
            context = df.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = []


def bounded_sample(df: DataFrame, rows: int, most: int, *keys: str) -> DataFrame:
    """About ``most`` of the ``rows`` rows of ``df``, chosen by a hash of ``keys``; all when there are fewer.

    A filter needs neither a sort nor a shuffle, and reruns choose the same rows.
    """
    if rows <= most:
        return df
    return df.where(F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53) < most / rows)


def small_text_batches(docs: DataFrame) -> None:
    """Hand texts to Python ``BATCH_TEXTS`` at a time, which bounds the memory of executors.

    The setting stays for the session, because results are computed after the operator returns.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_TEXTS:
        conf.set(BATCH_SETTING, str(BATCH_TEXTS))


def perhaps_in(df: DataFrame, ids: DataFrame, column: str, then=None, schema: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in ``ids``; run before a join so that it moves few others.

    A bitmap of fixed size holds the hashes of ``ids``.  No row that occurs there is lost; with very
    many ids more of the others stay, which the join then drops.  ``then`` may turn the remaining batches
    into others of ``schema`` in the same Python process.
    """
    slot = F.xxhash64(column).bitwiseAND(BITMAP_SLOTS - 1)
    found = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(BITMAP_PART - 1)).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_SLOTS // BITMAP_PART, BITMAP_PART // 8), np.uint8)
    for row in found:
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def choose(batches):
        for batch in batches:
            slots = batch.column(batch.num_columns - 1).to_numpy()
            chosen = (shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(chosen.astype(bool)))

    work = choose if then is None else lambda batches: then(choose(batches))
    return df.select("*", slot.alias("slot")).mapInArrow(work, schema or df.schema)


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``.  Large and small stars
    alternate until nothing changes: each node hands its neighbours on to the
    smallest node it knows, so long chains shrink in few rounds.  Only minimums
    are aggregated, so a node with very many links is never held in one task.
    """
    scratch = Scratch()
    edges = scratch.keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        following = Scratch()
        edges = following.keep(small.select("e.u", "e.v").where("u <> v").distinct(), "links")
        scratch.clear()
        scratch = following
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
