"""Finding and masking secrets with a trigram index in front of the patterns.

Each pattern is turned into a Boolean query over the three-character strings
that any match must contain.  The documents' postings for those trigrams are
intersected, and the pattern itself runs only on the documents that remain.  A
pattern without a mandatory trigram, such as a run of hex digits, scans every
document.  All of it is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.plan import computed_once

MOST_CHOICES = 64  # literal variants followed through one pattern


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern``, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Credential formats; hex digits and access keys state their least length in the
# pattern, which selects the same runs as checking it afterwards.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{5,}\.eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]+"),
)


def _choices(item) -> set[str] | None:
    """All texts that a small part of a pattern matches, in lower case; None if too many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) in ("LITERAL", "RANGE") for k, _ in value):
        chars = {chr(c).lower() for k, v in value for c in (range(v[0], v[1] + 1) if str(k) == "RANGE" else [v])}
        return chars if len(chars) <= 8 else None
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _joined(value[2])
        return None if inner is None else inner | {""}
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for item in items:
        part = _choices(item)
        if part is None or len(found) * len(part) > MOST_CHOICES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which one must hold: each a set of trigrams that all occur.

    Read from the most selective stretch of literals in the pattern, in lower
    case.  An empty list means that no trigram is mandatory.
    """
    stretches, current = [], {""}
    for item in [*regex_parser.parse(pattern), None]:
        part = _choices(item) if item else None
        if part is not None and len(current) * len(part) <= MOST_CHOICES:
            current = {a + b for a, b in product(current, part)}
        else:
            stretches.append(current)
            current = part or {""}
    usable = [s for s in stretches if min(map(len, s)) >= 3]
    if not usable:
        return []
    best = max(usable, key=lambda s: min(map(len, s)))
    alternatives = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in best}
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def candidate_rules(docs: DataFrame, id_col: str, text_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Per id (``id``) the kinds (``kinds``) whose trigram query the document's postings satisfy."""
    terms = [
        (rule.kind, f"{rule.kind}/{number}", trigram, 1 << bit, (1 << len(alternative)) - 1)
        for rule in rules
        for number, alternative in enumerate(trigram_query(rule.pattern))
        for bit, trigram in enumerate(sorted(alternative))
    ]
    wanted = docs.sparkSession.createDataFrame(
        terms, "kind string, alternative string, trigram string, bit long, full long"
    )
    folded = computed_once(docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("folded")))
    present = F.array_compact(
        F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted({term[2] for term in terms})])
    )
    postings = folded.select("id", F.explode(present).alias("trigram"))
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("id", "kind", "alternative", "full")
        .agg(F.bit_or("bit").alias("found"))
        .where("found = full")
        .groupBy("id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _rule_spans(text: Column, rule: Rule, position: int) -> Column:
    """Accepted matches of one rule, in code points, from the lengths of matches and of the gaps between."""
    pattern = F.lit(rule.pattern)
    sizes = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")),
    )
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    sizes = F.zip_with(
        sizes,
        checked,
        lambda size, value: F.struct(
            size["gap"].alias("gap"), size["match"].alias("match"), F.length(value).alias("value")
        ),
    )
    span = "struct<start:int,position:int,end:int,kind:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, size: Column) -> Column:
        begin = state["at"] + size["gap"]
        end = begin + F.coalesce(size["match"], F.lit(0))
        found = F.struct(
            begin.alias("start"), F.lit(position).alias("position"), end.alias("end"), F.lit(rule.kind).alias("kind")
        ).cast(span)
        spans = F.when(size["value"] >= rule.min_chars, F.array_append(state["spans"], found)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(sizes, start, step, lambda state: state["spans"])


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add ``secrets``: the spans (``kind``, ``start``, ``end``) of each rule's matches.

    Positions count characters from 0, end exclusive; spans are ordered by start,
    then by the order of ``rules``.  Matches of one rule do not overlap, those of
    different rules may.  Every input row stays with its columns; an input column
    named ``secrets`` is replaced.  A null or empty text has no secrets.  Rows that
    share an id, or have none, are each judged by their own text.
    """
    rows = docs.select(F.struct("*").alias("row"))
    candidates = candidate_rules(docs, id_col, text_col, rules)
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    nothing = F.array().cast("array<struct<start:int,position:int,end:int,kind:string>>")
    per_rule = []
    for position, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            possible = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        else:
            possible = text.rlike(rule.pattern)
        per_rule.append(F.when(possible, _rule_spans(text, rule, position)).otherwise(nothing))
    secrets = F.transform(
        F.array_sort(F.concat(*per_rule)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return (
        rows.join(candidates, F.col(f"row.{id_col}").eqNullSafe(F.col("id")), "left")
        .select("row", secrets.alias("secrets"))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"], "secrets")
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def masked(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; overlapping secrets become one."""

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit(""))
        return F.struct(
            F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["out"], before, mark).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
