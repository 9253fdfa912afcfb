"""Mix the sources of a corpus to target weights by repeating or thinning out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.llm.tables import keep


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words every source should give to the mix: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code-point order,
    null last, take ``weights`` in turn and share the total size by them.  No target exceeds
    ``most`` times its source; what is cut off goes to the others by weight.  Sources
    sorted by ``most * size / weight`` hit that limit in this order, so the common
    level of the rest follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
               .withColumn("limit", (F.col("source_size") * most).cast("double"))
               .withColumn("reach", F.col("limit") / F.col("weight")))
    by_reach = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_reach.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    fits = F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))
    return (sources.withColumn("level", level).withColumn("common", F.min(fits).over(every)["level"])
            .select("source", "source_size",
                    F.least("limit", F.col("weight") * F.col("common")).alias("target")))


def mix_targets(docs: DataFrame, weights: tuple[int, ...], most: int) -> tuple[DataFrame, DataFrame]:
    """Size of every document, and every source's target."""
    sizes = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return sizes, keep(source_targets(sizes, weights, most), "targets")


def with_targets(docs: DataFrame, targets: DataFrame, seed: int) -> tuple[DataFrame, Column]:
    """``docs`` as ``d`` joined with ``targets`` as ``t``, and the number of copies to take of each row."""
    rate = F.when(F.col("t.source_size") > 0, F.col("t.target") / F.col("t.source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "d.doc_id"), 11) * F.lit(2.0 ** -53)
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    joined = docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return joined, copies.cast("int")


def mix_rates(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
              seed: int = 0) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per row of
    ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.
    A source's rate is its target over its size: every document is taken
    floor(rate) times, and once more with a probability equal to the fraction.
    The draw is a hash of ``seed`` and ``doc_id``, so reruns agree and equal rows are
    taken alike.  Documents of a source without words are not taken.
    """
    sizes, targets = mix_targets(docs, weights, most)
    joined, copies = with_targets(sizes, targets, seed)
    return joined.select("d.doc_id", "d.source", "d.size", "t.source_size", "t.target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                    seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as ``mix_rates`` says."""
    _, targets = mix_targets(docs, weights, most)
    joined, copies = with_targets(docs, targets, seed)
    again = F.explode(F.array_repeat(F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]), copies))
    return joined.select(again.alias("row")).select("row.*")
