"""Word search against a brute-force ranking of made-up documents."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from tidewater.llm import lexical_search as L

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def _expected(docs, queries, k):
    counts = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in docs]
    having = collections.Counter(term for _, count in counts for term in count)
    number = sum(1 for _, count in counts if count)
    total = sum(sum(count.values()) for _, count in counts)
    rows = []
    for item, text in queries:
        found = []
        for doc_id, count in counts:
            measure = 100 - 50 + (50 * sum(count.values()) * number) // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * having[term] + 1)))
                * ((1000000000 * count[term]) // (1000 * count[term] + 20 * measure))
                for term in set(_terms(text)) if count[term]
            )
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def _texts(rng, count):
    words = [f"w{i}" for i in range(60)] + ["Größe", "ÄRGER", "Don't", "x_y", "the", "The", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("at_once", [4096, 3])
def test_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(L, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(3)
    texts = _texts(rng, 300)
    docs = [(i * 7 % 301, text) for i, text in enumerate(texts)] + [(400, None), (401, ""), (402, "?!"), (403, texts[5]), (404, texts[5])]
    queries = [(i, text) for i, text in enumerate(_texts(rng, 8))] + [(50, None), (51, "unknown"), (52, "THE the The")]
    found = L.rank_documents(
        spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), k=20,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, queries, 20)


@pytest.mark.parametrize("short, span", [(0, 64), (40, 16), (500, 128)])
def test_skipping_never_changes_the_best(short, span):
    rng = np.random.default_rng(short + span)
    for _ in range(60):
        lists = []
        for _ in range(rng.integers(1, 9)):
            docs = np.flatnonzero(rng.random(500) < rng.choice([0.01, 0.1, 0.7]))
            if len(docs):
                lists.append(L.Postings(docs, rng.integers(0, rng.choice([3, 50, 1000]), len(docs))))
        totals = np.zeros(500, np.int64)
        for postings in lists:
            totals[postings.docs] += postings.scores
        order = [d for d in np.lexsort((np.arange(500), -totals)) if totals[d] > 0][:10]
        docs, scores = L.best_documents(lists, 500, 10, short, span)
        assert docs.tolist() == order and scores.tolist() == totals[order].tolist()


def test_empty_tables(spark):
    no_docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert L.rank_documents(no_docs, queries).collect() == []
    assert L.rank_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), queries.limit(0)).collect() == []
