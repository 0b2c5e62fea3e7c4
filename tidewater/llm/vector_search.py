"""Exact top-k search by inner product, skipping blocks that cannot matter.

Vectors are ordered by a coarse signature and cut into blocks.  A block keeps
the extreme values of each component, so for any query the sum of the largest
possible products bounds every score in it.  A query visits the blocks in order
of their bounds and stops at the first bound below its k-th best score.  Each
query starts from the k-th best score among the vectors stored next to it, which
lets it skip most distant blocks outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stored

BLOCK = 256  # vectors under one bound
GROUP = 1 << 13  # vectors stored in one row
QUERIES = 256  # queries compared with a group at once
EXACT = 2**53  # integers up to here are exact in double precision


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued vectors; places that only one side has count as zero."""
    size = min(vectors.shape[1], len(query))
    vectors, query = vectors[:, :size], query[:size]
    if size and len(vectors) and np.abs(vectors).max() * np.abs(query).max() * size >= EXACT:
        whole = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in vectors]
        return np.array([max(-(2**63), min(2**63 - 1, x)) for x in whole], np.int64)
    return (vectors @ query).astype(np.int64)


class Block:
    """Ids and vectors of one block with the extremes of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.high, self.low = vectors.max(axis=0), vectors.min(axis=0)

    def bound(self, query: np.ndarray) -> float:
        size = min(len(query), len(self.high))
        bound = np.maximum(self.high[:size] * query[:size], self.low[:size] * query[:size]).sum()
        return bound + abs(bound) * 1e-9  # rounding never lowers a bound


def search_blocks(blocks: list[Block], query: np.ndarray, own_id: int, k: int, floor: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` (scores, ids) among the blocks, leaving out scores below ``floor``."""
    scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.array([block.bound(query) for block in blocks])
    for at in np.argsort(-bounds, kind="stable"):
        if floor is not None and bounds[at] < floor:
            break
        found = _products(blocks[at].vectors, query)
        good = blocks[at].ids != own_id
        if floor is not None:
            good &= found >= floor
        if good.any():
            scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, blocks[at].ids[good]])
            best = np.lexsort((ids, -scores))[:k] if len(scores) < 2**62 else None
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                floor = int(scores[-1])
    return scores, ids


def _blocks(ids: bytes, vectors: bytes) -> list[Block]:
    ids, vectors = np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64)
    vectors = vectors.reshape(len(ids), -1)
    return [Block(ids[at : at + BLOCK], vectors[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]


def _stored_groups(k: int):
    """Rows of a sorted partition to group rows, and to rows of queries with their first floor."""
    names = ["is_query", "ids", "vectors", "floors"]

    def rows(is_query: bool, ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray) -> pa.RecordBatch:
        packed = [pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, floors)]
        return pa.RecordBatch.from_arrays([pa.array([is_query]), *packed], names=names)

    def group(ids: list[int], values: list[list[float]], asked: list[bool]) -> Iterator[pa.RecordBatch]:
        width = max(map(len, values))
        vectors = np.array([v + [0.0] * (width - len(v)) for v in values], np.float64)
        ids, asked = np.array(ids, np.int64), np.flatnonzero(asked)
        blocks = _blocks(ids.tobytes(), vectors.tobytes())
        yield rows(False, ids, vectors, np.empty(0, np.int64))
        for at in range(0, len(asked), QUERIES):
            some, floors = asked[at : at + QUERIES], []
            for row in some:
                scores, _ = search_blocks(blocks, vectors[row], ids[row], k, None)
                floors.append(scores[-1] if len(scores) == k else -(2**63))
            yield rows(True, ids[some], vectors[some], np.array(floors, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, asked = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            values += batch.column(1).to_pylist()
            asked += batch.column(2).to_pylist()
            while len(ids) >= GROUP:
                yield from group(ids[:GROUP], values[:GROUP], asked[:GROUP])
                ids, values, asked = ids[GROUP:], values[GROUP:], asked[GROUP:]
        if ids:
            yield from group(ids, values, asked)

    return run


def _search_pairs(k: int):
    """Each row holds one group and one set of queries; gives the queries' best in that group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                blocks = _blocks(row["ids"], row["vectors"])
                own, floors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floors"], np.int64)
                queries = np.frombuffer(row["queries"], np.float64).reshape(len(own), -1)
                found = [
                    (own_id, *search_blocks(blocks, query, own_id, k, int(floor)))
                    for own_id, query, floor in zip(own, queries, floors)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(ids) for _, _, ids in found])),
                        pa.array(np.concatenate([ids for _, _, ids in found])),
                        pa.array(np.concatenate([scores for _, scores, _ in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def _signature(vector: Column) -> Column:
    """Signs of the first components: vectors with the same signs are stored together."""
    return F.array_join(F.transform(F.slice(vector, 1, 12), lambda x: F.when(x < 0, "0").otherwise("1")), "")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Each component x becomes the integer ``floor(scale * x)``.  ``is_query``
    selects the query rows; every other row is a candidate, and so are other
    queries.  Ties go to the smaller id.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; a query with fewer than ``k`` candidates gets all.

    Rows with a null id or vector, or with a null, NaN or infinite component,
    take no part.  Rows that share an id are not candidates for each other.
    Vectors of different lengths are compared on the places both have.  Scores
    beyond 64 bits are cut to that range.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    usable = usable.withColumn("signature", _signature(F.col("vector")))
    groups = -(-usable.count() // GROUP)
    if not groups:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.col("id").alias("score"))
    table = stored(
        usable.repartitionByRange(groups, "signature", "id")
        .sortWithinPartitions("signature", "id")
        .select("id", "vector", "asked")
        .mapInArrow(_stored_groups(k), "is_query boolean, ids binary, vectors binary, floors binary"),
        "vector-groups",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = table.where("is_query").select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "floors")
    stored_vectors = table.where("not is_query").select("ids", "vectors")
    return (
        _each_with_each(queries, stored_vectors)
        .mapInArrow(_search_pairs(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _each_with_each(queries: DataFrame, groups: DataFrame) -> DataFrame:
    """Every set of queries beside every group of vectors, dealt out by group."""
    numbered = groups.withColumn("group", F.xxhash64("ids"))
    numbers = numbered.agg(F.collect_set("group").alias("numbers"))
    asked = queries.join(F.broadcast(numbers)).select("*", F.explode("numbers").alias("group")).drop("numbers")
    return asked.join(numbered, "group").drop("group")
