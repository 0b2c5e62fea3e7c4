"""SimHash fingerprints and near-duplicate groups by ball hashing.

Two fingerprints within ``r`` bits of each other meet in the middle: some value
lies within ``r / 2`` bits of both.  Each fingerprint therefore emits all
variants within half the radius, the variants are shuffled, and fingerprints
that share one are checked.  To keep the balls small, the search runs on the
three ways to leave out a third of the 64 bits: of two fingerprints at distance
``d``, one of these views shows at most ``2 d / 3`` differing bits.  For four
bits that makes 131 variants per distinct fingerprint instead of 2,081.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.staging import stored, utf8

THIRDS = (range(0, 21), range(21, 42), range(42, 64))
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of the text's word shingles: a bit is set if over half their hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int):
    """SimHash of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in utf8(texts)], pa.int64())

    return fingerprint(F.col(text))


def _ball_views(max_bits: int) -> list[tuple[np.uint64, np.ndarray]]:
    """For each view of the fingerprint: its mask, and the bit flips within half its radius."""
    half = -(-(2 * max_bits // 3) // 2)
    views = []
    for left_out in THIRDS:
        bits = [1 << i for i in range(64) if i not in left_out]
        flips = [sum(c) for n in range(half + 1) for c in combinations(bits, n)]
        views.append((np.uint64(sum(bits)), np.array(flips, np.uint64)))
    return views


def _variants(max_bits: int):
    views = _ball_views(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for mask, flips in views:
                for at in range(0, len(flips), 64):
                    some = flips[at : at + 64]
                    variants = (prints[:, None] & mask) ^ some[None, :]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(variants.ravel().view(np.int64)), pa.array(np.repeat(prints, len(some)).view(np.int64))],
                        names=["variant", "print"],
                    )

    return run


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would.

    Each fingerprint is compared only with those not yet reached, so a dense
    bucket costs about its size rather than its square.
    """
    links, left = [], np.unique(prints)
    while left.size:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                reached = left[near]
                links += [(int(at), int(x)) for x in reached]
                frontier += list(reached)
                left = left[~near]
    return links


def _bucket_links(max_bits: int):
    """Verified links within each run of equal variants; the input is sorted by variant."""

    def linked(variants: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], variants[1:] != variants[:-1])))
        sizes = np.diff(np.append(starts, len(variants)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        pairs = [np.stack([prints[two], prints[two + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found = spanning_links(prints[start : start + size], max_bits)
            if found:
                pairs.append(np.array(found, np.uint64))
        pairs = np.sort(np.concatenate(pairs).view(np.int64), axis=1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            variants = np.concatenate([variants, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            last = np.searchsorted(variants, variants[-1])  # the last run may go on in the next batch
            if last:
                yield linked(variants[:last], prints[:last])
                variants, prints = variants[last:], prints[last:]
        if len(variants):
            yield linked(variants, prints)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one column of distinct signed 64-bit fingerprints.  The
    links leave out those that other links imply.
    """
    return (
        prints.mapInArrow(_variants(max_bits), "variant long, print long")
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(_bucket_links(max_bits), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    A-Z is lower-cased and words are runs without ASCII white space.  Groups
    are transitive.  Returns one row per input row: ``id_col``, ``fingerprint``
    (signed 64-bit integer) and ``component_id``, the smallest id in the group.

    A text with fewer words than a shingle is one shingle; a null, empty or
    blank text has fingerprint zero and is grouped like any other.  Rows without
    an id keep their row, and a group without any id has a null
    ``component_id``.  Only distinct fingerprints are compared, so exact copies
    cost one row each.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("print")),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    members = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    classes = distinct.join(members.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("class")
    )
    smallest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    named = stored(classes.join(smallest, "class").select("print", "component_id"), "fingerprint-groups")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that share that id one stays.  Rows without an id cannot be named as
    a group's document; they stay, repeated rows once.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col)
    named = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()).dropDuplicates())
