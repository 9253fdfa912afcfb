"""Corpus jobs against brute-force versions, the tokenizer library and held-out labels."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm.jaccard_join import similar_groups
from marketflow.llm.license_scan import scan_licenses
from marketflow.llm.nearest_vectors import nearest_vectors
from marketflow.llm.packing import END_ID, pack_documents, pack_lengths
from marketflow.llm.quality_rules import judge_quality
from marketflow.llm.queries import URL_RULES, toxicity, vocabulary
from marketflow.llm.secret_scan import find_secrets, known_spans, mask_secrets, with_field
from marketflow.llm.source_mix import mix_rates, mixed_documents
from marketflow.llm.token_counts import count_tokens
from marketflow.llm.toxicity import passages, score_toxicity
from marketflow.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, source string, n long, copies string, `set` int"
BASE = "the quick brown fox jumps over the lazy dog while seven small birds watch from a tall tree near the river bank"

# Made-up texts and credentials: null, empty and blank ones, repeats, near copies, special
# tokens, odd spaces, broken notices and one very long text.
TEXTS = [
    None, "", " \n\t ", "one", "one", "ONE", "two words", BASE, BASE.upper(), BASE + " today", BASE + " now and then",
    "a b c d e f g", "a b c d e f h", "x " * 300, "<|endoftext|> it's  odd　space here <|startoftext|>",
    "Été naïve — ΑΣ Σ 12½ 日本語 😀😀\r\n\x0b\x1c end", "line\nline\n\nline \nother",
    "Apache-License, GNU General Public License; the MIT license, cc by and cc-by",
    "permission is hereby granted free of charge to any odd person obtaining a copy of this software",
    'token = "0123456789abcdef0123456789" and Password:hunter22 or secret=abc', "AKIA" + "Q7" * 10 + " api_key=token=abcdefgh",
    "éé passwd: 'p4ss/word+=' " + "f" * 24, "word " * 40_000 + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 4 else None, i, "x", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(3, "one", "s0", 1, "y", 2), (None, BASE, "s1", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def real(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def by_id(df):
    return {row.doc_id: row for row in df.collect() if row.doc_id is not None}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(docs, real, n, percent):
    for table in (docs, real):
        texts = {row.doc_id: row.text for row in table.collect() if row.doc_id is not None}
        sets = {}
        for i, text in texts.items():
            words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
            sets[i] = {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()
        group = {i: i for i in texts}
        for i in sorted(texts):
            for j in sorted(texts):
                both = len(sets[i] & sets[j])
                if i < j and sets[i] and both * 100 >= percent * (len(sets[i]) + len(sets[j]) - both):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
        found = by_id(similar_groups(table, n, percent))
        assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
            i: (len(sets[i]), group[i]) for i in texts}
    assert similar_groups(docs).count() == docs.count()


def test_licences(docs, real):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for table in (docs, real):
        found = by_id(scan_licenses(table))
        for row in table.where("doc_id is not null").collect():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row.text))
            at = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
            got = found[row.doc_id]
            assert (got.n_words, got.n_base) == (len(words), len(at))
            assert (got.first_word, got.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
            assert got.base_labels == ",".join(sorted({label for _, label in at}))
            assert set(filter(None, got.base_labels.split(","))) <= set(got.labels.split(","))
    assert by_id(scan_licenses(docs))[18].labels == "mit"     # one word was put into the notice


def test_notices_with_words_put_in(spark):
    start, end = "Redistribution and use in source and binary forms,", "with or without modification, are permitted"
    whole = f"{start} {end}"
    texts = [f"{start} for any purpose, {end}", f"{whole}. {whole}", f"{start} {BASE} {BASE} {end}", f"{end} {start}",
             f"source and binary {BASE[:60]} {whole}", f"{start} for any use in source or other form, {end}"]
    found = by_id(scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert [found[i].labels for i in range(6)] == ["bsd", "bsd", "", "", "bsd", "bsd"]
    assert [round(found[i].score, 2) for i in range(6)] == [0.83, 1.0, 0.0, 0.0, 1.0, 0.83]
    assert [[(n.first, n.last) for n in found[i].notices or []] for i in (0, 1)] == [[(0, 16)], [(0, 13), (14, 27)]]


def test_toxicity_on_held_out_labels(spark, data_root, docs):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in found.collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.02 * n[0, 0]
    unlabelled = score_toxicity(docs, labels.where("false"))
    assert unlabelled.count() == docs.count() and unlabelled.where("score <> 0").isEmpty()


def test_passages_of_a_text_with_very_many_hits():
    """Every hit lies far from the others, so each is a passage of its own."""
    places = np.arange(200_000) * 50
    assert passages(places, np.ones(len(places)), -0.25) == pytest.approx([1.0] * len(places))


def test_passages_equal_recursive_definition():
    def split(scores):
        if not len(scores) or max(scores) <= 0:
            return []
        total = np.concatenate([[0], np.cumsum(scores)])
        _, a, b = max((total[b] - total[a], a, b) for a in range(len(total)) for b in range(a + 1, len(total)))
        return split(scores[:a]) + [total[b] - total[a]] + split(scores[b:])

    rng = np.random.default_rng(5)
    for _ in range(200):
        places = np.flatnonzero(rng.random(30) < 0.3)
        scores = np.full(30, -0.25)
        scores[places] = rng.random(len(places))
        assert np.allclose(sorted(passages(places, scores[places], -0.25)), sorted(split(scores)))


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1?x", "https://example.org/en/12#a", "http://example.org/en/2",
            "http://org", "http://org/", "http://x.com/fr/://y", "ftp://notcom/fr/", "http://com/de/", "http://a.b.c.com?/de/",
            "http://.com/de/x\ny"]
    pages = spark.createDataFrame([*enumerate(urls), (3, urls[3])], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        rest = (urls[row.page_id] or "").partition("://")[2]
        host = lower(re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 24)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1001, [0.0] * 24), (1002, [None] + [1.0] * 23), (1003, [float("nan")] * 24), (1100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for row in nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    hits = 0
    for query in range(0, 400, 50):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        want = [int(i) for i in np.lexsort((np.arange(400), distance)) if i != query][:10]
        hits += len(set(want) & set(found[query]))
    assert len(found) == 8 and hits >= 0.95 * 80
    assert found[0] == list(range(50, 60))


def test_secrets(docs, real):
    patterns = [("assign", r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
                ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for table in (docs, real):
        found, masked = by_id(find_secrets(table)), by_id(mask_secrets(table))
        for row in table.where("doc_id is not null").collect():
            text = row.text or ""
            want = sorted((m.start(), k, m.end()) for k, (_, p, least) in enumerate(patterns)
                          for m in re.finditer(p, text) if len(m.group(1)) >= least)
            spans = [(s.start, s.kind, s.end) for s in found[row.doc_id].spans]
            assert [s for s in spans if s[1] != "field"] == [(a, patterns[k][0], b) for a, k, b in want]
            if not spans:
                assert masked[row.doc_id] == row or row.doc_id == 3
            for start, _, end in spans:
                assert text[start:end] not in masked[row.doc_id].text


def test_no_part_of_a_secret_survives(spark):
    # Credentials made up for this test, the parts that must go, and where the value ends.
    cases = [
        ('password = "Tr0ub4dor&3!xyz" # login', ["Tr0ub", "&", "3", "!", "xyz"], '" # login'),
        ("password: hunter22@Prod!2024, then log in", ["hunter", "@", "Prod", "!", "2024"], ", then log in"),
        ("Password: P@ssw0rd!", ["P@", "ssw0rd", "!"], ""),
        ("passwd='correct horse & battery!' ok", ["correct", "horse", "&", "battery", "!"], "' ok"),
        ('{"token":"abcdefgh&1","user":"bob"}', ["abcdefgh", "&", "1"], '","user":"bob"}'),
        ("https://example.org/?token=abcdef12&password='my pass!phrase' end", ["abcdef", "my", "pass", "!", "phrase"], "' end"),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(cases)], "doc_id long, text string")
    masked = by_id(mask_secrets(table))
    for i, (text, gone, rest) in enumerate(cases):
        assert not [part for part in gone if part in masked[i].text], masked[i].text
        assert "[secret][secret]" not in masked[i].text
        assert text[max(end for _, _, end in known_spans(text)):] == rest


def test_field_adds_what_patterns_leave_open():
    # A made-up run of two credentials of which a pattern knows the first.
    text = 'key "0123456789abcdef01234567" Xk9#mQ2!vL8 end'
    known = known_spans(text)
    assert known == [(5, 2, 29)]
    assert with_field(text, known, [(4, 30)]) == known
    assert with_field(text, known, [(4, 42)]) == [*known, (31, 3, 42)]


def test_token_counts_equal_library(docs, real):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for table in (docs, real):
        found = by_id(count_tokens(table, vocabulary("byte_bpe_50k.json")))
        for row in table.where("doc_id is not null").collect():
            n = len(library.encode(row.text or "", add_special_tokens=False).ids)
            assert (found[row.doc_id].n_tokens, found[row.doc_id].over_limit) == (n, n > 1024)
            assert found[row.doc_id].n_bytes == len((row.text or "").encode())


def test_packing_round_trip(docs, real):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for table in (docs.dropDuplicates(["doc_id"]), real):
        pieces, filled, padding = collections.defaultdict(list), collections.defaultdict(list), 0
        for row in pack_documents(table, vocabulary("word_bpe_49k.json"), 512).collect():
            pieces[row.doc_id].append(row)
            filled[row.sequence_id].append((row.offset, row.length))
        for row in table.collect():
            ids = library.encode(row.text or "", add_special_tokens=False).ids + [END_ID]
            parts = sorted(pieces[row.doc_id], key=lambda p: p.start)
            assert np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist() == ids
            assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
            assert {p.doc_tokens for p in parts} == {len(ids)}
        for parts in filled.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= 512
            padding += 0 if end & (end - 1) == 0 else 512 - end
        assert padding <= 0.01 * sum(length for parts in filled.values() for _, length in parts)
    assert pack_lengths(np.array([1]), 512) == [(0, 0, 1, 0, 0)]


def test_quality_measures_and_labels(spark, data_root, docs, real):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    for table in (docs, real):
        found = by_id(judge_quality(table, labels))
        for row in table.where("doc_id is not null").collect():
            text, word = row.text or "", r"[^\x20\x09-\x0D]+"
            words = re.findall(word, text)
            windows = collections.defaultdict(list)
            for i in range(len(words) - 2):
                windows[tuple(words[i:i + 3])].append(i)
            covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
            lines = [line for line in text.split("\n") if re.search(word, line)]
            got = found[row.doc_id]
            assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words) == (
                len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
            assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
            assert got.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    folder = os.path.join(data_root, "sf0.01")
    judged = judge_quality(spark.read.parquet(os.path.join(folder, "documents.parquet")), labels)
    n = {(r.quality, r.kept): r["count"] for r in judged.where("not base_failed").join(labels, "doc_id")
         .groupBy("quality", "kept").count().collect()}
    assert n.get((1, False), 0) <= 0.01 * n[1, True] and n.get((0, True), 0) <= 0.05 * n[0, False]
    assert judge_quality(docs, labels.where("false")).where("not base_failed and not kept").isEmpty()


def test_source_mix(spark, docs, real):
    rates = mix_rates(real).collect()
    size, target, taken = (collections.Counter() for _ in range(3))
    for row in rates:
        size[row.source] += row["size"]
        target[row.source] = row.target
        taken[row.source] += row["size"] * row.copies
        assert row.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(size))}
    left, open_sources = sum(size.values()), set(size)
    while over := {s for s in open_sources
                   if left * weight[s] / sum(weight[o] for o in open_sources) > 3 * size[s]}:
        left -= sum(3 * size[s] for s in over)
        open_sources -= over
    for source in size:
        share = left * weight[source] / sum(weight[o] for o in open_sources)
        assert target[source] == pytest.approx(share if source in open_sources else 3 * size[source])
    assert sum(taken.values()) == pytest.approx(sum(size.values()), rel=0.25)
    assert sorted(rates) == sorted(mix_rates(real.repartition(5)).collect())
    mixed = mixed_documents(docs)
    assert mixed.schema.names == docs.schema.names
    assert mixed.count() == mix_rates(docs).agg(F.sum("copies")).first()[0]


def test_empty_tables(docs):
    none, labels = docs.where("false"), docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")
    word = vocabulary("word_bpe_49k.json")
    for result in (similar_groups(none), scan_licenses(none), score_toxicity(none, labels), find_secrets(none),
                   mask_secrets(none), count_tokens(none, vocabulary("byte_bpe_50k.json")), pack_documents(none, word),
                   judge_quality(none, labels), mix_rates(none), mixed_documents(none)):
        assert result.isEmpty()
    vectors = docs.sparkSession.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).isEmpty()


def test_pipeline_keeps_columns_and_packs(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, folder).columns == table.columns
    assert corpus_pipeline.run(spark, folder).where("length > 0").count() > 0


def test_pipeline_stages_on_repeated_and_missing_ids(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "sf0.001")
    good = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"term{i}" for i in range(60))
    third = " ".join(f"name{i}" for i in range(60))
    stage = lambda f, rows: sorted(map(tuple, f(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
                                       .collect()), key=str)
    rows = [(1, good), (1, good), (2, good + " more"), (None, good), (2, other), (None, third), (None, third), (4, ""), (5, None)]
    assert stage(corpus_pipeline.one_per_group, rows) == sorted(
        [(1, good), (2, other), (None, third), (4, ""), (5, None)], key=str)

    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    best = judge_quality(documents, labels).where("kept").orderBy(F.desc("score")).first().doc_id
    text = documents.where(F.col("doc_id") == best).first().text
    odd = spark.createDataFrame([(-1, text), (-1, "too short"), (None, "too short"), (None, text)],
                                "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd)
    left = corpus_pipeline.good_documents(spark, docs, folder).where("doc_id is null or doc_id < 0").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(-1, text), (None, text)], key=str)
