"""Corpus jobs over the tables of a data folder, one row per document, page or neighbour."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.collocations import find_collocations
from marketflow.llm.jaccard_join import similar_groups
from marketflow.llm.lexical_search import search
from marketflow.llm.license_scan import scan_licenses
from marketflow.llm.nearest_vectors import nearest_vectors
from marketflow.llm.packing import pack_documents
from marketflow.llm.quality_rules import judge_quality
from marketflow.llm.secret_scan import KINDS, find_secrets
from marketflow.llm.source_mix import mix_rates
from marketflow.llm.token_counts import count_tokens
from marketflow.llm.toxicity import score_toxicity
from marketflow.llm.url_rules import judge_urls
from marketflow.llm.warc_archives import archived_pages
from marketflow.sources.tables import read_table

# Site rules: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85 % shared 4-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), n=4, percent=85)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or noticed in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("notices")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, data_dir, "labels").where(remainder != 0)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the site rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern spans, and all spans."""
    spans = F.col("spans")
    written = lambda part: F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter(spans, lambda s: s["kind"] != "field")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(written(patterns), 256).alias("base_sha256"),
        written(spans).alias("spans"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training windows of 4,096 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules on every document."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, and its source's target."""
    return mix_rates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the WARC archives says, after all pages were written to them."""
    return archived_pages(read_table(spark, data_dir, "pages"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to see where test texts leaked."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))
