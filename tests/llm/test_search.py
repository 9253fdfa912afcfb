"""Ranked search and collocations against plain versions that count everything."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from marketflow.llm import collocations, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def lower(text):
    return (text or "").translate(LOWER)


def best_matches(docs, items, k):
    counted = [(doc, Counter(TERM.findall(lower(text)))) for doc, text in docs]
    counted = [(doc, terms) for doc, terms in counted if terms]
    total, spread = sum(sum(t.values()) for _, t in counted), Counter()
    for _, terms in counted:
        spread.update(terms.keys())
    out = []
    for item, text in items:
        scores = []
        for doc, terms in counted:
            long = 75 + 25 * sum(terms.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * spread[t] + 1)))
                        * (10 ** 9 * terms[t] // (1000 * terms[t] + 12 * long)) for t in TERM.findall(lower(text)) if terms[t])
            if score > 0:
                scores.append((-score, doc))
        scores.sort(key=lambda s: (s[0], s[1] is not None, s[1]))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(scores[:k])]
    return sorted(out, key=str)


def texts(seed, number):
    """Made-up texts with frequent and rare words."""
    draw = random.Random(seed)
    word = lambda: f"{draw.choice('abÉ')}{int(draw.expovariate(0.1))}"
    return [" ".join(word() for _ in range(int(draw.lognormvariate(3, 1)))) for _ in range(number)]


@pytest.mark.parametrize("block", [1000, 7])
def test_search_finds_the_highest_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", block)
    docs = list(enumerate(texts(1, 400))) + [(400, None), (401, ""), (402, "!?"), (None, "a1 a2 b3"), (7, "a1 a1"), (7, "a1 a1"),
                                             (403, "a1 b2 É3 " * 20_000)]
    items = list(enumerate(texts(2, 20))) + [(20, None), (21, "nowhere"), (22, "A1 a1 b2")]
    table = spark.createDataFrame([(d, t, 0, 0) for d, t in docs], "doc_id long, text string, row int, items int")
    got = lexical_search.search(table, spark.createDataFrame(items + items[:1], "item_id long, text string"), k=5)
    assert sorted(map(tuple, got.collect()), key=str) == best_matches(docs, items, 5)


def test_search_without_documents_or_items(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, one).count() == 0
    assert lexical_search.search(one.withColumnRenamed("item_id", "doc_id"), items).count() == 0


def phrases(docs, least, top):
    """All phrases counted as they stand in the texts."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for phrase, a in often.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    around[phrase[i:i + n]] = max(around[phrase[i:i + n]], a)
        found = []
        for phrase, a in often.items():
            if around[phrase] == 0 or 100 * around[phrase] < 80 * a:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out += [(lang, rank + 1, text.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_plain_counts(spark, bits):
    """Short fingerprints make phrases clash, so the search has to start again."""
    draw = random.Random(3)
    sentence = lambda: draw.choice(["New  York City", "new york", "the\tend", "É so", "so so so so so"]) + draw.choice([" ", ".", "\n", ", "])
    docs = [(draw.choice(["en", "de", None]), "".join(sentence() for _ in range(draw.randrange(30)))) for _ in range(60)]
    docs += [("en", None), ("en", ""), (None, " .,"), ("fr", "once only"), ("en", "new york " * 30_000)]
    table = spark.createDataFrame([(i // 2, t, lang, 0) for i, (lang, t) in enumerate(docs)], "doc_id long, text string, lang string, mark int")
    got = collocations.find_collocations(table, least=5, top=6, bits=bits)
    assert sorted(map(tuple, got.collect())) == phrases(docs, 5, 6)


def test_collocations_of_nothing(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
