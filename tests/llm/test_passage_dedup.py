"""Passage removal against a brute-force version on made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import passage_dedup as P


def _expected(rows, window):
    words = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, found in words:
        order = (doc_id is None, doc_id or 0)
        for i in range(len(found) - window + 1):
            key = tuple(found[i : i + window])
            first[key] = min(first.get(key, order), order)
    result = []
    for doc_id, found in words:
        drop = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i : i + window])] < (doc_id is None, doc_id or 0):
                drop.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(found) if i not in drop)
        result.append((doc_id, kept, len(found), len(drop)))
    return sorted(result, key=str)


def _documents(count, window, seed=5):
    """Made-up texts of few words, so that passages of every length repeat, also within a text."""
    rng = random.Random(seed)
    common = [" ".join(rng.choices("abcdefgh", k=rng.randint(window, 4 * window))) for _ in range(6)]
    rows = []
    for i in range(count):
        parts = [rng.choice(common) if rng.random() < 0.4 else " ".join(rng.choices("abcdeföß", k=rng.randint(1, 30)))
                 for _ in range(rng.randint(0, 8))]
        rows.append((i * 2, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(None, common[0]), (None, common[1]), (1, None), (3, ""), (5, " \n "), (7, "a " * 3000), (9, "a " * 2000)]
    return rows + [(11, rows[4][1]), (13, rows[4][1]), (0, common[2] + " twice the same id"), (15, " ".join(["x"] * 40))]


@pytest.mark.parametrize("window, slice_bytes, block_bytes", [(13, 8 << 20, 24 << 20), (5, 2000, 3000), (2, 500, 10**9)])
def test_equals_brute_force(spark, monkeypatch, window, slice_bytes, block_bytes):
    monkeypatch.setattr(P, "BLOCK_BYTES", block_bytes)
    rows = _documents(120, window)
    docs = spark.createDataFrame([(a, b, "old") for a, b in rows], "doc_id long, text string, n_words string").repartition(5)
    index_rows = P._index_rows

    def small_slices(window, blocks):  # tasks import the module anew, so the size travels with the function
        run = index_rows(window, blocks)

        def limited(batches):
            P.SLICE_BYTES = slice_bytes
            return run(batches)

        return limited

    monkeypatch.setattr(P, "_index_rows", small_slices)
    found = P.drop_repeated_passages(docs, window)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, window)


def test_factors_join_known_windows():
    known = [True, True, False, False, True, False]
    assert P.factors(P.np.array(known), 3) == [(0, 4), (4, 7)]
    assert P.factors(P.np.zeros(4, bool), 3) == []


def test_empty_table(spark):
    assert P.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
