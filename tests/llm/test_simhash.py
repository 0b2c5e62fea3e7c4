"""Fingerprints and their groups against all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tidewater.llm.components import connected_components
from tidewater.llm.simhash import fingerprint_links, keep_one_of_each_group, near_duplicate_groups, simhash, spanning_links


def grouped(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprint_is_the_majority_of_each_bit():
    text = "The quick\tbrown fox\njumps over the lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 4) & (2**64 - 1) == value
    assert simhash(b"one two", 4) & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(None, 4) == simhash(b"", 4) == simhash(b" \n\t", 4) == 0


def test_components(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    rows, tops = found.collect(), grouped(nodes, links)
    assert {r.node for r in rows} == nodes and all(tops[r.node] == tops[r.component] for r in rows)
    assert len({r.component for r in rows}) == len(set(tops.values()))
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_links_join_all_fingerprints_within_the_distance(spark):
    draw = random.Random(3)
    prints = set()
    for _ in range(60):  # centres with neighbours at one to six bits
        centre = draw.getrandbits(64)
        prints |= {centre} | {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for _ in range(12)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    for most in (0, 1, 3, 4, 6):
        table = spark.createDataFrame([(p,) for p in signed], "print long")
        found = [(r.a, r.b) for r in fingerprint_links(table, most).collect()]
        near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most]
        assert set(found) <= set(near)
        assert grouped(signed, found) == grouped(signed, near)


def test_spanning_links_of_a_dense_bucket_are_few():
    prints = np.unique(np.random.default_rng(1).integers(0, 64, 500).astype(np.uint64))
    assert len(spanning_links(prints, 6)) == len(prints) - 1


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [
        (5, base, 1), (2, base, 1), (9, base.replace("word399", "other"), 1), (4, "something else entirely here now", 1),
        (7, None, 1), (6, "", 1), (None, base, 1), (None, "no id and no copy of this text", 1), (5, base, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    groups = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(5, 2), (2, 2), (9, 2), (4, 4), (7, 6), (6, 6), (None, 2), (None, None)}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted([r.doc_id for r in kept.collect()], key=str) == [2, 4, 6, None, None]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
