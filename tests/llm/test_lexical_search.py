"""Ranked search against a plain loop over all documents and queries."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from linkspark.llm import lexical_search
from linkspark.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(TERM.findall(lowered))


def plain_search(docs, queries, k=10):
    bags = [(i, terms(t)) for i, t in docs]
    n, words = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in queries:
        scored = []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * n // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scored.append((-score, i is None, i, score))
        rows += [(item, rank, s[2], s[3]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return rows


@pytest.fixture
def texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    odds = 1 / np.arange(1, 301)
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(1, 80), p=odds / odds.sum()))) for i in rng.permutation(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(25)]  # copies tie, so ids decide
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "Ärger w250 " * 20000), (2004, "W250 w250_w299"), (None, "w299 w298")]
    queries = [(i, " ".join(rng.choice(words, 12))) for i in range(30)] + [(90, None), (91, "zzz"), (92, docs[7][1]), (92, "ärger Ärger W250")]
    return docs, queries


@pytest.mark.parametrize("pass_chars, chunk", [(10**6, 4_000_000), (600, 3000)])
def test_equals_plain_search(spark, texts, monkeypatch, pass_chars, chunk):
    monkeypatch.setattr(lexical_search, "CHUNK_CHARS", chunk)
    docs, queries = texts
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = search(table, spark.createDataFrame(queries, "item_id long, text string"), pass_chars=pass_chars).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_search(docs, queries), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert search(none, items).collect() == []
    assert search(none, items.limit(0)).collect() == []


def test_accumulators_stop_without_changing_scores():
    """Once ten documents hold the rare term, documents with only the frequent ones get no accumulator."""
    queries = lexical_search._block([0], ["rare common"])
    stats = lexical_search.Statistics(1000, 5000, np.where(queries.terms == lexical_search.words_of(["rare"]).hashes[0], 10, 900))
    ranking = lexical_search.Ranking(queries, stats, 10)
    seen = []
    merge = ranking._merge
    ranking._merge = lambda q, ids, score: (seen.append(np.count_nonzero(score)), merge(q, ids, score))
    ranking.add(np.arange(100), ["rare common"] * 10 + ["common word"] * 90)
    assert seen == [10]
    assert ranking.best[0][1].tolist() == list(range(10))
