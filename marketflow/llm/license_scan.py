"""Find licence notices in documents, altered ones included, by aligning word grams with templates."""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm import text_arrays as ta
from marketflow.llm.tables import keep, small_text_batches

GRAM = 3                 # words per rolling hash
STRETCH = 2              # a notice takes less than so many times the words of its template
COVERAGE = 0.6           # share of a template's grams that a notice must show

# Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of common short notices, each with its licence.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
]


def hashed_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return ta.find_words(data, np.array([0, len(data)]), ta.ALNUM).hash


def template_grams(spark, templates: list[tuple[str, str]]) -> DataFrame:
    """Every rolling gram of the templates with its place; a few rows per template."""
    rows = []
    for number, (_, text) in enumerate(templates):
        words = hashed_words(text)
        grams, _ = ta.rolling(np.zeros(len(words), np.int64), words, GRAM)
        rows += [(int(g), number, place, len(grams)) for place, g in enumerate(grams.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, place int, grams int")


def longest_rise(places: np.ndarray) -> tuple[int, int, int]:
    """Length of the longest rising subsequence, and the index of its first and last item."""
    tops, begins, best = [], [], (0, 0, 0)      # lowest end of a rise of each length, and where that rise begins
    for i, place in enumerate(places.tolist()):
        k = bisect_left(tops, place)
        begin = begins[k - 1] if k else i
        tops[k:k + 1], begins[k:k + 1] = [place], [begin]
        if k == best[0]:
            best = (k + 1, begin, i)
    return best


def passages(at: np.ndarray, place: np.ndarray, grams: int) -> list[tuple[int, int, float]]:
    """First word, last word and coverage of every passage that shows enough of a template of ``grams`` grams.

    Grams at the words ``at`` (sorted) equal those at ``place`` of the template.  A passage shows
    them in the template's order; other words may stand anywhere between them.
    """
    need = math.ceil(COVERAGE * grams - 1e-9)
    ends = np.searchsorted(at, at + STRETCH * (grams + GRAM) - GRAM + 1)
    found, i = [], 0
    while i < len(at):
        shown, begin, last = longest_rise(place[i:ends[i]])
        if shown < need:
            i = int(np.searchsorted(ends, ends[i] + need - shown))      # every further gram adds one at most
        elif begin:
            found += passages(at[i:i + begin], place[i:i + begin], grams)
            i += begin
        else:
            found.append((int(at[i]), int(at[i + last]) + GRAM - 1, shown / grams))
            i += last + 1
    return found


def notice_spans(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """Passages that follow a template: ``row``, ``template``, ``first``, ``last`` word and ``coverage``.

    ``docs`` has ``row`` and ``text``.  The grams that a document shares with a template are
    gathered per document and template, and ``passages`` aligns them.
    """
    def grams(batches):
        for batch in batches:
            for row, data, offsets in ta.slices(batch.column(1)):
                words = ta.find_words(data, offsets, ta.ALNUM)
                hashes, at = ta.rolling(words.text, words.hash, GRAM)
                cut = np.searchsorted(words.text[at], np.arange(len(offsets)))
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(offsets) - 1),
                     pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["row", "grams"])

    known = F.broadcast(template_grams(docs.sparkSession, templates))
    hits = keep(docs.select("row", "text").mapInArrow(grams, "row long, grams array<long>")
                .select("row", F.posexplode("grams").alias("at", "gram")).join(known, "gram")
                .select("row", "template", "at", "place", "grams").distinct(), "notices")

    def align(batches):
        for batch in batches:
            rows, flat = [], batch.column(3).flatten()
            at, place = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            ends = np.cumsum(batch.column(3).value_lengths().to_numpy(zero_copy_only=False))
            for row, template, grams, begin, end in zip(*(batch.column(i).to_pylist() for i in range(3)),
                                                        [0, *ends[:-1]], ends):
                order = begin + np.lexsort((-place[begin:end], at[begin:end]))      # of one word's places, use one
                rows += [(row, template, *passage) for passage in passages(at[order], place[order], grams)]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["row", "template", "first", "last", "coverage"])

    return (hits.groupBy("row", "template", "grams").agg(F.collect_list(F.struct("at", "place")).alias("hits"))
            .where(F.size("hits") >= F.col("grams") * COVERAGE - 1e-9)
            .mapInArrow(align, "row long, template int, first int, last int, coverage double"))


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Per row: number of words, places of all phrases, the first and last of them, and their labels."""
    wanted = [(hashed_words(phrase), label) for phrase, label in phrases.items()]

    def find(batches):
        for batch in batches:
            for row, data, offsets in ta.slices(batch.column(2)):
                n = len(offsets) - 1
                words = ta.find_words(data, offsets, ta.ALNUM)
                counts = np.bincount(words.text, minlength=n)
                begins = np.cumsum(counts) - counts
                found, labels = [np.zeros(0, np.int64)], [set() for _ in range(n)]
                for phrase, label in wanted:
                    at = np.flatnonzero(words.hash[:max(len(words.hash) - len(phrase) + 1, 0)] == phrase[0])
                    for j in range(1, len(phrase)):
                        at = at[words.hash[at + j] == phrase[j]]
                    at = at[words.text[at] == words.text[at + len(phrase) - 1]]
                    found.append(at)
                    for i in np.unique(words.text[at]):
                        labels[i].add(label)
                places = np.sort(np.concatenate(found))
                text = words.text[places]
                hits = np.bincount(text, minlength=n)
                ends = np.cumsum(hits)
                none = hits == 0
                pick = lambda at: pa.array(
                    np.where(none, 0, np.append(places, 0)[np.where(none, 0, at)] - begins), mask=none)
                yield pa.record_batch(
                    [batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.array(counts), pa.array(hits),
                     pick(ends - hits), pick(ends - 1), pa.array([sorted(x) for x in labels], pa.list_(pa.string()))],
                    ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        find, "row long, doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>")


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licences named or noticed in every document of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (where the first and last of them start, else
    null), ``base_labels``, ``labels`` (with those of passages that follow a template),
    ``score`` (best share of a template shown, 1 with a phrase) and ``notices`` (the passages).
    Null and empty texts have no words and no labels; equal rows get equal results.
    """
    small_text_batches(docs)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    label = F.get(F.array(*[F.lit(name) for name, _ in templates]), F.col("template"))
    notices = notice_spans(rows, templates).groupBy("row").agg(
        F.collect_set(label).alias("noticed"), F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_list(F.struct("first", "last", label.alias("label")))).alias("notices"))
    joined = lambda names: F.array_join(F.array_sort(names), ",")
    both = F.array_union("base", F.coalesce("noticed", F.array().cast("array<string>")))
    return phrase_places(rows, phrases).join(notices, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(both).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"), "notices")
