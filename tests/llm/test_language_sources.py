"""Languages per source on made-up documents of two invented languages."""

from __future__ import annotations

import random

from tidewater.llm.language_sources import languages_by_source

WORDS = {"xx": ["tharn", "wighth", "hawth", "threth", "thaw"], "yy": ["zocolo", "lozico", "colizo", "ozolo", "lico"]}


def _documents(wrong_source):
    rng, rows = random.Random(1), []
    for i in range(200):
        language = "xx" if i % 3 else "yy"
        source = ("a", "b", "c", "d", "e", None)[i % 6 if i % 7 else 1]
        label = {"xx": "yy", "yy": "xx"}[language] if source == wrong_source else f" {language.upper()} "
        rows.append((i, " ".join(rng.choices(WORDS[language], k=40)), source, label))
    return rows + [(900, None, "a", "xx"), (901, "12 !", "a", "yy"), (902, "tharn hawth thaw", "z", None)]


def test_a_mislabelled_source_stands_out(spark):
    schema = "doc_id long, text string, source string, lang string"
    right, wrong = (
        {(r.source, r.language): r for r in languages_by_source(spark.createDataFrame(_documents(s), schema)).collect()} for s in ("", "c")
    )
    assert {key: row.documents for key, row in right.items()} == {key: row.documents for key, row in wrong.items()}
    assert sum(row.documents for row in right.values()) == 203
    assert sum(row.mislabelled for row in right.values()) == 0
    for key, row in wrong.items():
        assert row.mislabelled == (row.documents if key[0] == "c" else 0)
        assert row.mean_confidence is None if key[1] is None else 0.5 < row.mean_confidence <= 1
    assert right["a", None].documents == 2 and right["z", "xx"].documents == 1
    assert languages_by_source(spark.createDataFrame([], schema)).collect() == []
