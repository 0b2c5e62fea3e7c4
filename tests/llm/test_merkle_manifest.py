"""Hash trees against a direct recursive version, with nulls, repeated rows and several widths."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, fields=("doc_id", "source", "lang", "n_chars", "text")):
    return _sha("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in fields))


def _tree(nodes, width):
    """Root of a list of digests, and each one's siblings from the bottom up."""
    members, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        parents, groups = [], []
        for at in range(0, len(nodes), width):
            run = nodes[at : at + width]
            for slot in range(len(run)):
                for i in members[at + slot]:
                    paths[i] += run[:slot] + run[slot + 1 :]
            parents.append(_sha("".join(run)))
            groups.append([i for m in members[at : at + width] for i in m])
        nodes, members = parents, groups
    return nodes[0], paths


def _expected(rows, width):
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {}
    for lang in order:
        leaves = sorted(trees[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
        digests = [_leaf(r) for r in leaves]
        lower[lang] = (leaves, digests, *_tree(digests, width))
    root, above = _tree([lower[lang][2] for lang in order], width)
    result = []
    for lang, upper in zip(order, above):
        leaves, digests, subroot, paths = lower[lang]
        result += [(r["doc_id"], d, subroot, root, _sha("".join(p + upper))) for r, d, p in zip(leaves, digests, paths)]
    return sorted(result, key=str)


def _rows(count):
    """Made-up documents: one language holds most, one has a single row, some columns are null."""
    langs = ["en"] * 7 + ["de", "éo", None]
    rows = [
        {"doc_id": i * 3, "source": f"s{i % 4}" if i % 5 else None, "lang": langs[i % 10], "n_chars": i if i % 6 else None,
         "text": None if i % 9 == 0 else "ö" * (i % 13), "leaf": "an old column of this name"}
        for i in range(count)
    ]
    return rows + [dict(rows[0], lang="lone")] + [dict(r) for r in rows[:3]]


def _manifest(spark, rows, width):
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    leaf = M.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    return M.hash_manifest(docs, leaf, F.col("lang"), ["doc_id"], width)


@pytest.mark.parametrize("width, block", [(2, 1024), (2, 4), (3, 9), (5, 1024)])
def test_equals_the_recursive_tree(spark, monkeypatch, width, block):
    monkeypatch.setattr(M, "BLOCK_LEAVES", block)
    rows = _rows(83)
    found = _manifest(spark, rows, width).select("doc_id", "leaf", "subroot", "root", M.proof_digest(F.col("path")).alias("proof"))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, width)


def test_a_path_leads_to_the_root_and_a_change_does_not(spark):
    manifest = _manifest(spark, _rows(40), 2)
    for seen, verdict in ((F.col("leaf"), True), (M.digest(F.lit("other")), False), (F.lit(None).cast("string"), False)):
        found = M.with_verdict(manifest, seen).collect()
        assert len(found) == 44 and all(r.verified is verdict and (r.folded_root == r.root) is verdict for r in found)


def test_one_row_and_no_row(spark):
    (row,) = _manifest(spark, _rows(1)[:1], 2).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert _manifest(spark, [], 2).collect() == []
