"""Shared lines are dropped from all documents but the first."""

from __future__ import annotations

import random
from collections import defaultdict

from tidewater.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, id string, line string"


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "old", "x", "y") for i, t in rows], SCHEMA)


def expected(rows):
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    order = lambda i: float("inf") if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == order(i)]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def check(spark, rows):
    found = drop_repeated_lines(frame(spark, rows))
    assert found.columns == ["doc_id", "text", "id", "line", "n_lines", "n_dropped"]
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()], key=str) == expected(rows)


def test_odd_rows(spark):
    check(
        spark,
        [
            (3, "A shared line of text\nown words here\n a shared LINE of text\t"),
            (1, "a shared line of text\nshort"),
            (1, "a shared line of text\nanother line, also in seven"),
            (7, "short\nanother line, also in seven\n\n"),
            (8, "ÀÉÎÕÜÀÉÎÕ\nÀÉÎÕÜÀÉÎÕÜ"),
            (9, "ÀÉÎÕÜÀÉÎÕ\nÀÉÎÕÜÀÉÎÕÜ\nàéîõüàéîõü"),
            (10, None),
            (11, ""),
            (None, "a shared line of text\nonly without an id"),
            (None, "only without an id"),
        ],
    )


def test_random_documents(spark):
    draw = random.Random(5)
    lines = [f"{draw.choice(['', ' '])}line number {n}{'!' * draw.randrange(3)}" for n in range(60)]
    check(spark, [(i, "\n".join(draw.choices(lines, k=draw.randrange(9)))) for i in range(80)])


def test_small_filter_gives_the_same_result(spark):
    rows = [(i, f"line {i} of many lines\nline {i % 40} of these lines") for i in range(3000)]
    found = drop_repeated_lines(frame(spark, rows), max_filter_bits=2**11)
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()], key=str) == expected(rows)


def test_no_documents(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0
