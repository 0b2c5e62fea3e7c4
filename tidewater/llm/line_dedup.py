"""Removing lines that several documents share, keeping the first occurrence.

Two Bloom filters are built in one pass over the corpus: one of line keys
seen once, one of keys seen a second time.  A key that occurs in two documents
is always in the second filter, so only keys found there ("suspects") are
shuffled.  The shuffle confirms them exactly and picks the document that keeps
the line; a false positive of the filter is recognised there and costs one
small row.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import binary_rows, stored, utf8

BLOCKS = 256  # equal ranges of filter slots, merged independently


def line_keys(text: bytes | None) -> list[bytes]:
    """The comparison key of each line: ASCII white space stripped, A-Z in lower case."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def _eligible(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def _document_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    return [key for key in set(line_keys(text)) if _eligible(key, min_chars)]


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _slots(keys: list[bytes]) -> np.ndarray:
    """Two 32-bit filter positions per key, shape (keys, 2)."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return hashes.view(np.uint32).reshape(-1, 2)


def _slot_lists(min_chars: int):
    """Per batch and slot block: the positions set, twice if two documents set them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [key for text in utf8(batch.column(0)) for key in _document_keys(text, min_chars)]
            slots, counts = np.unique(_slots(keys).ravel(), return_counts=True)
            slots = np.repeat(slots, np.minimum(counts, 2))
            blocks, starts = np.unique(slots // (2**32 // BLOCKS), return_index=True)
            parts = np.split(slots, starts[1:]) if len(blocks) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array([len(p) for p in parts], pa.int64()), binary_rows(parts)],
                names=["block", "n", "slots"],
            )

    return run


def _merge_blocks(log2_bits: int):
    """Merge the lists of each block, sorted by block, into its two filters; keep the second."""
    width = 2**log2_bits // BLOCKS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def finished():
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()), binary_rows([np.packbits(twice, bitorder="little")])],
                names=["block", "bits"],
            )

        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != current:
                    if current is not None:
                        yield finished()
                    current, once, twice = block, np.zeros(width, bool), np.zeros(width, bool)
                slots = (np.frombuffer(packed, np.uint32) >> np.uint32(32 - log2_bits)) % width
                again = np.flatnonzero(slots[1:] == slots[:-1])
                twice[slots[again]] = True
                twice[slots[once[slots]]] = True
                once[slots] = True
        if current is not None:
            yield finished()

    return run


def _twice_seen(docs: DataFrame, text_col: str, min_chars: int, max_filter_bits: int) -> tuple[int, np.ndarray]:
    """Size (log2) and bits of the filter of keys seen in more than one document."""
    lists = stored(
        docs.select(text_col).mapInArrow(_slot_lists(min_chars), "block int, n long, slots binary"), "line-slots"
    )
    positions = lists.agg(F.sum("n")).first()[0] or 0
    log2_bits = min(max(16, math.ceil(math.log2(8 * positions + 1))), int(math.log2(max_filter_bits)))
    merged = (
        lists.select("block", "slots")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_blocks(log2_bits), "block int, bits binary")
    )
    width = 2**log2_bits // BLOCKS // 8
    bits = np.zeros(BLOCKS * width, np.uint8)
    for row in merged.toLocalIterator():
        bits[row.block * width : (row.block + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return log2_bits, bits


def _suspect_rows(min_chars: int, log2_bits: int, shared_bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared_bits.value
        for batch in batches:
            keys, rows = [], []
            for row, text in enumerate(utf8(batch.column(1))):
                found = _document_keys(text, min_chars)
                keys += found
                rows += [row] * len(found)
            slots = _slots(keys) >> np.uint32(32 - log2_bits)
            hit = np.flatnonzero(((twice[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).all(axis=1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([rows[i] for i in hit], pa.int64())),
                    pa.array([_digest(keys[i]) for i in hit], pa.binary()),
                ],
                names=["id", "line"],
            )

    return run


def _line_remover():
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def remove(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        kept, totals, dropped = [], [], []
        for text, drop in zip(utf8(texts), repeated.to_pylist()):
            text = text or b""
            total = text.count(b"\n") + 1
            if drop:
                drop = set(drop)
                lines = [
                    line for line, key in zip(text.split(b"\n"), line_keys(text)) if not key or _digest(key) not in drop
                ]
                dropped.append(total - len(lines))
                text = b"\n".join(lines)
            else:
                dropped.append(0)
            kept.append(text)
            totals.append(total)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    return remove


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    max_filter_bits: int = 2**30,
) -> DataFrame:
    """Drop each line that an earlier document (smaller id) also has.

    Lines are compared by key: ASCII white space stripped at both ends, A-Z in
    lower case.  Keys shorter than ``min_chars`` characters are left alone.  A
    key found in two or more documents keeps its lines, repeats included, only
    in the document with the smallest id.

    Returns every input row with ``text_col`` reduced to the kept lines and the
    columns ``n_lines`` (before dropping) and ``n_dropped``, which replace input
    columns of these names.  A null or empty text is one empty line.  Rows with
    the same id count as one document, rows without an id as one document after
    all others.  An empty table gives an empty result.

    The filter takes 8 bits or more per key and probe, up to ``max_filter_bits``
    (128 MiB broadcast at the default).  Beyond that more keys are suspects;
    the result stays the same.
    """
    spark = docs.sparkSession
    log2_bits, bits = _twice_seen(docs, text_col, min_chars, max_filter_bits)
    shared_bits = spark.sparkContext.broadcast(bits)
    id_type = docs.schema[id_col].dataType.simpleString()
    suspects = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _suspect_rows(min_chars, log2_bits, shared_bits), f"id {id_type}, line binary"
        ),
        "line-suspects",
    )
    repeated = stored(
        suspects.groupBy("line")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.bool_or(F.isnull("id")).alias("unnamed"))
        .where("first < last or (unnamed and first is not null)")
        .select("line", "first"),
        "repeated-lines",
    )
    losses = (
        suspects.join(repeated, "line")
        .where("not id <=> first")
        .groupBy("id")
        .agg(F.collect_set("line").alias("lines"))
    )
    rows = docs.select(F.struct("*").alias("row"))
    result = _line_remover()(F.col(f"row.{text_col}"), F.col("lines"))
    columns = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return (
        rows.join(losses, F.col(f"row.{id_col}").eqNullSafe(F.col("id")), "left")
        .select("row", result.alias("result"))
        .select(
            *[
                F.col("result.text").alias(text_col) if c == text_col else F.col("row")[c].alias(c)
                for c in docs.columns
                if c in columns or c == text_col
            ],
            "result.n_lines",
            "result.n_dropped",
        )
    )
