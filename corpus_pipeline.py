"""Turn a raw document table into packed training windows, stage by stage.

``run`` writes each stage's result as Parquet in the session's shared folder and hands the
reread table to the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.jaccard_join import similar_groups
from marketflow.llm.packing import pack_documents
from marketflow.llm.quality_rules import kept_documents
from marketflow.llm.queries import vocabulary
from marketflow.llm.secret_scan import mask_secrets
from marketflow.llm.source_mix import mixed_documents
from marketflow.llm.tables import keep
from marketflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, each by its own text."""
    return kept_documents(docs, read_table(spark, data_dir, "labels"))


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group of near copies.

    Rows are told apart by id and text, so ids may be missing or repeated.  Rows without id
    give way to others, and of equal rows one stays.  Texts without words are in no group and stay.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    rows = docs.select(key.alias("row"), "doc_id").groupBy("row").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("times"))
    groups = similar_groups(docs.select(key.alias("doc_id"), "text"), n=5, percent=80).where("n_shingles > 0").select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group")).distinct()
    members = keep(groups.join(rows, "row"), "members")
    first = keep(members.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "times")).alias("first"))
        .select("first.row", "first.times"), "firsts")
    copies = members.join(first, "row", "left_anti").select("row")
    repeated = keep(first.where("times > 1").select("row"), "repeated")
    others = keep(copies.union(repeated), "copies")
    single = docs.join(others, key == others["row"], "left_anti")
    return single.union(docs.join(repeated, key == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"]))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_per_group),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
