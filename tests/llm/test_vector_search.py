"""Exact search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import vector_search
from tidewater.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, score int"


def expected(rows, k, step):
    usable = [(i, [int(np.floor(np.float32(x) * 256.0)) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for query, own in usable:
        if query % step == 0:
            best = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != query)[:k]
            result += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(result)


@pytest.mark.parametrize("group", [64, 1 << 13])
def test_all_scores_and_ties(spark, monkeypatch, group):
    monkeypatch.setattr(vector_search, "GROUP", group)
    random = np.random.default_rng(3)
    vectors = np.concatenate([random.normal(c, 0.2, (100, 8)) for c in (-1, 0, 1)] + [np.tile([[0.5] * 8], (90, 1))])
    rows = [(i, v.astype(np.float32).tolist(), 0) for i, v in enumerate(vectors)]
    nan, infinite = float("nan"), float("inf")
    rows += [(400, None, 0), (410, [nan] * 8, 0), (420, [infinite] + [0.0] * 7, 0), (430, [None] * 8, 0), (None, [1.0] * 8, 0), (440, [9.0] * 3, 0), (450, [], 0)]
    found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 10)


def test_few_or_large_vectors(spark):
    rows = [(0, [3e6, -2e6], 0), (1, [3e6, 1.0], 0)]
    found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == expected(rows, 5, 2)
    assert top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert top_k(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).count() == 0


def test_bounds_hold():
    random = np.random.default_rng(5)
    block = vector_search.Block(np.arange(50), random.integers(-99, 99, (50, 6)).astype(float))
    for query in random.integers(-99, 99, (200, 6)).astype(float):
        assert block.bound(query) >= (block.vectors @ query).max()
