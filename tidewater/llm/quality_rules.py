"""Text statistics and a learned, readable list of rules over them.

Rules are learned by sequential covering: a conjunction of thresholds is grown
on part of the labelled documents until it covers only bad ones, pruned on the
rest, and the documents it covers are set aside before the next is learned.  The
list becomes one ordered Spark ``CASE`` expression, so applying it needs no
Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import utf8

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks",
)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that stand in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    index: dict[bytes, int] = {}
    ranks, span = np.array([index.setdefault(word, len(index)) for word in words], np.int64), 1
    while span < window:  # number the distinct runs of 2, 4, ... words from those half as long
        shift = min(span, window - span)
        pairs = ranks[: len(ranks) - shift] * (int(ranks.max()) + 1) + ranks[shift:]
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        span += shift
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    text = text or b""
    words = text.split()
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = len(text) - int(codes[128:192].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        characters - int(codes[list(SPACES)].sum()),
        int(codes[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        int(codes[65:91].sum()),
        int(codes[48:58].sum()),
        int(codes[list(b"!?.,;:")].sum()),
    )


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of the whole text, as columns named in ``COUNTS``.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in runs of
    eight that occur twice or more.  A null text counts as empty.  Input columns
    of these names are replaced.
    """

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(text) for text in utf8(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], names=list(COUNTS))

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in COUNTS]
    return docs.select(F.struct("*").alias("row"), count(text_col).alias("found")).select(*kept, "found.*")


def shares() -> dict[str, Column]:
    """Size-independent statistics that rules test, as expressions over the counts."""
    words, chars, lines = (F.greatest(F.lit(1), F.col(c)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "repeated_words_share": F.col("n_repeat_words") / words,
        "distinct_words_share": F.col("n_distinct_words") / words,
        "repeated_lines_share": F.col("n_dup_lines") / lines,
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
    }


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic: at least ``value`` if ``above``, else less."""

    statistic: str
    above: bool
    value: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.statistic] >= self.value if self.above else table[self.statistic] < self.value

    def column(self) -> Column:
        statistic = shares()[self.statistic]
        return statistic >= self.value if self.above else statistic < self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.value:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, bool)
    for condition in rule:
        covered &= condition.holds(table)
    return covered


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the best information gain until only bad documents are covered."""
    rule, covered = (), np.ones(len(bad), bool)
    while len(rule) < most and (covered & ~bad).any():
        total = covered.sum()
        before = np.log2(max((covered & bad).sum(), 1e-9) / total)
        best_gain, best = 1e-9, None
        for name, values in table.items():
            held = np.unique(values[covered])
            if len(held) < 2:
                continue
            cuts = np.unique(np.quantile(held, np.linspace(0, 1, 65)[1:]))
            order = np.argsort(values[covered])
            ranked, ones = values[covered][order], np.concatenate([[0], np.cumsum(bad[covered][order])])
            below = np.searchsorted(ranked, cuts)  # documents under each cut
            for above, hits, size in ((False, ones[below], below), (True, ones[-1] - ones[below], total - below)):
                gains = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(size, 1)) - before)
                if gains.max() > best_gain:
                    best_gain, best = gains.max(), Condition(name, above, float(cuts[gains.argmax()]))
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Precision on held-back documents, drawn towards a half where few are covered."""
    covered = _covered(rule, table, len(bad))
    return float(((covered & bad).sum() + 1) / (covered.sum() + 2))


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.8, seed: int = 3
) -> list[Rule]:
    """Ordered rules for bad documents; an empty list if none is precise enough."""
    left, rules = np.ones(len(bad), bool), []
    random = np.random.default_rng(seed)
    while len(rules) < most_rules and (left & bad).any():
        growing = random.random(len(bad)) < 2 / 3
        grown_on, pruned_on = left & growing, left & ~growing
        part = lambda rows: {name: values[rows] for name, values in table.items()}
        if not (grown_on & bad).any():
            break
        rule = _grow(part(grown_on), bad[grown_on], most_conditions)
        held_back, held_bad = part(pruned_on), bad[pruned_on]
        while len(rule) > 1 and _worth(rule[:-1], held_back, held_bad) >= _worth(rule, held_back, held_bad):
            rule = rule[:-1]
        if not rule or _worth(rule, held_back, held_bad) < least_precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, table, len(bad))
    return rules


def learn_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_texts: int = 10_000
) -> list[Rule]:
    """Learn from at most ``most_texts`` labelled documents, chosen by a hash of their id.

    Label 0 marks a bad document.  Rows with a null id or label are left out.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_texts)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = (
        with_text_counts(texts)
        .select("id", "label", *[column.alias(name) for name, column in shares().items()])
        .toPandas()
        .sort_values(["id", "words"])
    )
    return learn_rules({name: rows[name].to_numpy(np.float64) for name in shares()}, rows["label"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """Whether to keep a document: false at the first rule that holds, true if none does."""
    choice = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        condition = rule[0].column()
        for further in rule[1:]:
            condition = condition & further.column()
        choice = choice.when(condition, F.lit(False))
    return choice.otherwise(F.lit(True))
