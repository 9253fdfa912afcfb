"""Allow and block rules for URLs, looked up by hash over host suffixes and path prefixes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8           # hex digits of the digest that the join compares first


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every URL of ``pages`` (``page_id``, ``url``) by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  The longest fitting rule wins; between equally long ones the longer
    host, then ``block``.  URLs that no rule fits, null ones included, get
    ``otherwise``.  Returns one row per page: ``page_id``, ``host``, ``path``,
    ``rule`` and ``verdict``.

    Each URL is expanded only into host suffixes and path prefixes of lengths that
    some rule has, so the expansion does not grow with the length of the URL.
    """
    digest = F.sha2("expression", 256)
    known = (rules.where("host is not null and path is not null")
             .select(F.concat("host", "path").alias("expression"), F.length("host").alias("host_length"),
                     "verdict")
             .groupBy("expression", "host_length").agg(F.max("verdict").alias("verdict"))
             .select(F.col("expression").alias("rule"), "host_length", "verdict", digest.alias("rule_digest"),
                     F.substring(digest, 1, PREFIX_HEX).alias("prefix")))
    shape = rules.agg(F.collect_set(F.length("path")).alias("paths"),
                      F.collect_set(F.size(F.split("host", r"\."))).alias("labels")).first()
    whole = lambda values: F.array(*[F.lit(v) for v in sorted(values)]).cast("array<int>")

    host, path = url_parts(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        host.alias("host"), path.alias("path"))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.filter(whole(shape["labels"]), lambda n: n <= F.size(parts)),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(F.filter(whole(shape["paths"]), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    expanded = (urls.withColumn("expression", F.explode_outer(expressions))
                .withColumn("digest", digest)
                .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX)))
    order = F.struct(F.length("rule"), "host_length", "verdict")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"),
                        F.struct(order.alias("order"), "rule", "verdict"))).alias("best")
    return (expanded.join(known, "prefix", "left")
            .groupBy("row", "page_id", "host", "path").agg(best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
