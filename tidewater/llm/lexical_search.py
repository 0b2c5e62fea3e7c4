"""Ranked search of words: the best documents for each query text, exactly.

Documents are indexed in shards that hold, for every word the queries use, the
documents with it.  A query adds up its short lists first (term at a time) into one
list of partial scores.  That list and the long ones are then read document by
document: each has a largest possible score, and once ``k`` documents are found,
lists that cannot lift a document above the k-th best no longer propose any; they are
only looked up, and only while a proposed document can still win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stored, utf8

SHARD_DOCS = 1 << 15
SHARD_BYTES = 64 << 20
SHORT_LIST = 256  # documents; lists up to this length are added up first
SPAN = 4096  # documents of a shard read between two looks at the k-th best score
QUERIES_AT_ONCE = 4096
NO_ID = 2**63 - 1  # stands for a null document id

# What separates terms becomes a space, A-Z become small letters; all other bytes stay.
_KEPT = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
TERM_BYTES = bytes(b + 32 if 0x41 <= b < 0x5B else b if b in _KEPT else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text: runs of digits, letters and all non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def weight(documents: int, having: int) -> int:
    """Weight of a term that ``having`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def _shard(ids: list[int], lengths: list[int], places: list[int], numbers: list[int]) -> pa.RecordBatch:
    """One row: the documents by ascending id, and the postings sorted by term and document."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    pairs = np.array(numbers, np.int64) * len(ids) + rank[np.array(places, np.int64)]
    pairs, counts = np.unique(pairs, return_counts=True)
    found, sizes = np.unique(pairs // max(1, len(ids)), return_counts=True)
    columns = [
        np.array(ids, np.int64)[order], np.array(lengths, np.int64)[order], (pairs % max(1, len(ids))).astype(np.int32),
        counts.astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([sum(n > 0 for n in lengths)], pa.int64()),
            pa.array([sum(lengths)], pa.int64()),
            pa.array([found.tolist()], pa.list_(pa.int32())),
            pa.array([sizes.tolist()], pa.list_(pa.int64())),
            *[pa.array([c.tobytes()], pa.binary()) for c in columns],
        ],
        names=["n_docs", "n_terms", "terms", "sizes", "ids", "lengths", "docs", "counts"],
    )


SHARD = "n_docs long, n_terms long, terms array<int>, sizes array<long>, ids binary, lengths binary, docs binary, counts binary"


def _index(vocabulary):
    """Index the terms of the vocabulary (a broadcast mapping of term to number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        ids, lengths, places, numbers, size = [], [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, text in zip(some.column(0).to_pylist(), utf8(some.column(1))):
                    words = terms(text)
                    found = [n for n in map(known.get, words) if n is not None]
                    if not words:
                        continue
                    places += [len(ids)] * len(found)
                    numbers += found
                    ids.append(NO_ID if doc_id is None else doc_id)
                    lengths.append(len(words))
                    size += len(text)
                    if len(ids) >= SHARD_DOCS or size >= SHARD_BYTES:
                        yield _shard(ids, lengths, places, numbers)
                        ids, lengths, places, numbers, size = [], [], [], [], 0
        if ids:
            yield _shard(ids, lengths, places, numbers)

    return run


class Postings:
    """Documents with a term, ascending, and what the term adds to each one's score."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray):
        self.docs, self.scores = docs, scores
        self.bound = int(scores.max()) if len(scores) else 0

    def add_to(self, docs: np.ndarray, totals: np.ndarray) -> None:
        """Add this list's scores of the given documents, skipping to each."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        totals += np.where(self.docs[at] == docs, self.scores[at], 0)


def summed(lists: list[Postings], n_docs: int) -> Postings:
    """Several lists as one, term by term."""
    totals = np.zeros(n_docs, np.int64)
    for postings in lists:
        totals[postings.docs] += postings.scores
    docs = np.flatnonzero(totals)
    return Postings(docs, totals[docs])


def best_documents(lists: list[Postings], n_docs: int, k: int, short: int = SHORT_LIST, span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest total scores above 0, ties to the smaller document."""
    small = [p for p in lists if len(p.docs) <= short]
    merged = [summed(small, n_docs)] if small else []
    lists = sorted([p for p in merged + [p for p in lists if len(p.docs) > short] if p.bound > 0], key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists])  # what lists up to here can add together
    docs, scores, floor = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for start in range(0, n_docs, span):
        asked = int(np.searchsorted(reach, floor, side="right"))  # the first list that must propose documents
        if asked == len(lists):
            break
        parts = [p.docs[slice(*np.searchsorted(p.docs, (start, start + span)))] for p in lists[asked:]]
        proposed = np.unique(np.concatenate(parts))
        totals = np.zeros(len(proposed), np.int64)
        for postings in lists[asked:]:
            postings.add_to(proposed, totals)
        for i in range(asked - 1, -1, -1):
            open_ = totals + reach[i] > floor
            proposed, totals = proposed[open_], totals[open_]
            lists[i].add_to(proposed, totals)
        good = totals > floor
        docs, scores = np.concatenate([docs, proposed[good]]), np.concatenate([scores, totals[good]])
        best = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[best], scores[best]
        if len(docs) == k:
            floor = int(scores[-1])
    return docs, scores


def _search(queries, weights, documents: int, total: int, k: int):
    """Each shard's best documents for each query; ``queries`` maps an item to its terms' numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids, lengths = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["lengths"], np.int64)
                docs, counts = np.frombuffer(shard["docs"], np.int32), np.frombuffer(shard["counts"], np.int32).astype(np.int64)
                measure = np.array([50 + 50 * n * documents // total for n in lengths.tolist()], np.int64)
                share = (1_000_000_000 * counts) // (1000 * counts + 20 * measure[docs])
                ends = np.cumsum(shard["sizes"])
                lists = {
                    term: Postings(docs[end - size : end].astype(np.int64), weights.value[term] * share[end - size : end])
                    for term, size, end in zip(shard["terms"], shard["sizes"], ends)
                }
                items, found, scores = [], [], []
                for item, numbers in queries.value:
                    best, points = best_documents([lists[n] for n in numbers if n in lists], len(ids), k)
                    items += [item] * len(best)
                    found.append(ids[best])
                    scores.append(points)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.int64()), pa.array(np.concatenate(found)), pa.array(np.concatenate(scores))],
                    names=["item_id", "doc_id", "score"],
                )

    return run


def _search_some(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(found for _, found in queries)))}
    shards = stored(docs.mapInArrow(_index(context.broadcast(vocabulary)), SHARD), "word-lists")
    documents, total = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    pairs = shards.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("having"))
    weights = {row.terms: weight(documents, row.having) for row in pairs.toLocalIterator()}
    asked = [(item, [vocabulary[term] for term in found]) for item, found in queries]
    search = _search(context.broadcast(asked), context.broadcast(weights), documents or 0, total or 1, k)
    return shards.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents for each query, by weighted term frequency.

    With N documents that have a term, L terms in all of them, n in one and df
    documents that have a term w, the term weighs floor(1000 ln((2N+2)/(2df+1))).  A
    document's measure m is 50 + 50nN/L, and w occurring tf times adds its weight times
    10^9 tf / (1000 tf + 20 m); divisions round down.  Each different term of a query
    counts once.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for scores above 0.
    Equal scores rank by ascending document id.  A null or empty text has no terms,
    so such a query has no rows.  Queries with the same id are one query with the
    terms of all; queries without an id are left out.  Rows that share a document id
    are ranked each; a document without an id comes after its equals.  Ids are
    integers.

    Queries are taken in blocks of 4096, so that what every worker holds of them stays
    small, however many there are; each block reads the documents once.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.where(F.col(query_id_col).isNotNull()).select(
        F.col(query_id_col).cast("long").alias("id"), F.col(query_text_col).alias("text")
    )
    found = source.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    block: dict[int, dict[bytes, None]] = {}
    for row in chain(asked.sort("id").toLocalIterator(), [None]):
        if block and (row is None or len(block) >= QUERIES_AT_ONCE and row.id not in block):
            found = found.unionByName(_search_some(source, [(item, list(words)) for item, words in block.items()], k))
            block = {}
        if row is not None:
            block.setdefault(row.id, {}).update(dict.fromkeys(terms((row.text or "").encode())))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
    )
