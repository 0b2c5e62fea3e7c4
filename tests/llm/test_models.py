"""Language, quality and rule models: held-out accuracy and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_id, quality_network, quality_rules

ODD = [None, "", "\n", "1 2 3", "a", "é", "word " * 20_000]


def prose(draw: random.Random, syllables: str, words: int = 80) -> str:
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up prose in two languages; every fourth document has symbols after its words."""
    draw, rows = random.Random(8), []
    for i in range(400):
        text = prose(draw, "the ing er on an ou re" if i % 2 else "der ung sch ein keit ü zu")
        rows.append((i, text.replace(" ", "*** ") if i % 4 == 3 else text, "en" if i % 2 else "de", int(i % 4 != 3)))
    rows += [(None, "no id", "en", 1), (1000, None, "en", 0), (1001, "no labels", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_language_of_held_out_documents(spark, documents):
    model = language_id.train_from_documents(documents.where("doc_id % 3 = 0"))
    assert model.languages == ["de", "en"]
    found = language_id.identify_language(documents.withColumn("score", F.lit("old")), model)
    assert found.columns == ["doc_id", "text", "lang", "quality", "lang_pred", "score"]
    rows = found.where("doc_id < 1000 and doc_id % 3 > 0").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    names, scores = model.predict(ODD)
    assert names[:4] == ["und"] * 4 and names[4] in model.languages and ((scores >= 0) & (scores <= 1)).all()
    empty = language_id.train_from_documents(documents.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(documents, empty).collect()} == {"und"}


def test_profile_is_the_sum_of_bound_trigrams():
    text = "Abc ab"
    codes = [0, *(language_id._letter_codes()[ord(c)] for c in "abc ab"), 0]
    letters = language_id._symbol_vectors().astype(np.int64)[codes]
    total = sum(np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(letters, letters[1:], letters[2:]))
    assert (language_id.profiles([text, None])[0] == total).all()


def test_quality_of_held_out_documents(spark, documents):
    labels = documents.select("doc_id", "quality").where("doc_id % 3 > 0")
    network = quality_network.train_from_labels(documents, labels)
    scored = quality_network.score_quality(documents, network).where("doc_id < 1000 and doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    scores = network.score([t and t.encode() for t in ODD])
    assert np.isfinite(scores).all() and ((scores >= 0) & (scores <= 1)).all()
    untrained = quality_network.train_from_labels(documents, labels.limit(0))
    assert untrained.score([b"any", None]).tolist() == [0.5, 0.5]


def test_network_reads_the_whole_text(documents):
    filters = np.zeros((quality_network.WIDTH, 256, quality_network.FILTERS), np.float32)
    filters[0, ord("#"), 0] = 1
    network = quality_network.QualityNetwork(filters, np.ones(2 * quality_network.FILTERS, np.float32), 0.0)
    for at in (0, 5000, 8191, 8192, 39_999):
        text = b"a" * at + b"#" + b"a" * (39_999 - at)
        assert network.features(text)[quality_network.FILTERS] == 1


def test_text_counts():
    def brute(text):
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, seen, again = Counter(windows), set(), 0
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        for line in text.split("\n"):
            again += bool(line.strip(" \t\n\v\f\r")) and line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated)

    draw = random.Random(1)
    texts = ["", "a", "é b #", "x y\nx y\n\n \n \n", "one two three four five six seven eight " * 3]
    texts += [" ".join(draw.choices("ab", k=40)) + "\n" + draw.choice(["", "a b\na b"]) for _ in range(60)]
    for text in texts:
        assert quality_rules.text_counts(text.encode())[:5] == brute(text)
    assert quality_rules.text_counts(None) == quality_rules.text_counts(b"")


def test_learned_rules(spark, documents):
    rules = quality_rules.learn_from_labels(documents, documents.select("doc_id", "quality").where("doc_id % 3 > 0"))
    assert any(condition.statistic in ("symbols_per_word", "chars_per_word") for rule in rules for condition in rule)
    judged = quality_rules.with_text_counts(documents.withColumn("n_words", F.lit("old"))).withColumn("kept", quality_rules.verdict(rules))
    rows = judged.where("doc_id < 1000 and doc_id % 3 = 0").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.95
    assert judged.where("kept is null").count() == 0
    assert quality_rules.learn_from_labels(documents, documents.limit(0)) == []
    assert documents.limit(1).withColumns(dict.fromkeys(quality_rules.COUNTS, F.lit(0))).select(quality_rules.verdict([])).first()[0]
