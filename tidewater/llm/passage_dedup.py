"""Removing passages that earlier documents have, by factors of a reference.

The reference is the corpus itself: every run of ``window`` words that a document
starts somewhere.  It is indexed in blocks by hash range, and each document is
looked up in every block that can hold a passage of it.  The document is then
parsed from left to right into factors: a factor begins at the next window that
an earlier document has and reaches as far as windows without a gap are known;
windows across the boundary of two factors are looked up like all others.  A factor
is at least ``window`` words long, and its words are removed.

A worker settles repeats within its own slice of documents first, so a passage
that very many documents share reaches its index block once per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored, utf8

SLICE_BYTES = 8 << 20  # text whose windows a worker sorts at once
SLICE_DOCS = 60_000  # documents of a slice, numbered in 16 bits
BLOCK_BYTES = 24 << 20  # text behind one index block
UNNAMED = 2**63 - 1  # stands for a null id: after all others
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Hash of the ``window`` words from each place on, for each place that has so many."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = hashes[: len(hashes) - window + 1].copy()
    for i in range(1, window):
        total = total * FACTOR + hashes[i : len(hashes) - window + 1 + i]
    return _mixed(total)


def _packed(hashes: np.ndarray, owners: np.ndarray, ids: np.ndarray) -> bytes:
    """Ascending hashes with the number of each one's document, in few bytes."""
    steps = np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    header = np.array([len(hashes), len(ids)], np.int64)
    parts = [header.tobytes(), ids.tobytes(), np.ascontiguousarray(steps).tobytes()]
    parts.append(np.ascontiguousarray(owners.astype(np.uint16).view(np.uint8).reshape(-1, 2).T).tobytes())
    data = b"".join(parts)
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=1).compress(data, asbytes=True)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document ids of :func:`_packed`."""
    size = int.from_bytes(packed[:8], "little")
    data = np.frombuffer(pa.Codec("zstd").decompress(packed[8:], decompressed_size=size, asbytes=True), np.uint8)
    n, n_ids = data[:16].view(np.int64)
    ids, data = data[16 : 16 + 8 * n_ids].view(np.int64), data[16 + 8 * n_ids :]
    steps = np.ascontiguousarray(data[: 8 * n].reshape(8, n).T).view(np.uint64).ravel()
    owners = np.ascontiguousarray(data[8 * n :].reshape(2, n).T).view(np.uint16).ravel()
    return np.cumsum(steps, dtype=np.uint64), ids[owners]


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which entries a smaller owner has too; hashes come sorted, the owners of each ascending."""
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)
    first = np.repeat(owners[starts], np.diff(np.append(starts, len(hashes))))
    return owners > first


def _found(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes.view(np.int64))], names=["id", "hash"])


def _slice_rows(ids: list[int], texts: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """Index rows of a slice (block from 0), and what the slice knows by itself (block -1)."""
    known, numbers = np.unique(np.array(ids, np.int64), return_inverse=True)
    owners = np.repeat(numbers, [len(t) for t in texts])
    hashes = np.concatenate(texts)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    again = _repeated(hashes, owners)
    settled = known[owners[again]].tobytes() + hashes[again].tobytes()
    hashes, owners = hashes[~again], owners[~again]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, bool)
    hashes, owners = hashes[new], owners[new]
    edges = np.searchsorted(hashes, np.array([(b << 64) // blocks for b in range(1, blocks)], np.uint64))
    parts = []
    for part, numbers in zip(np.split(hashes, edges), np.split(owners, edges)):
        used, short = np.unique(numbers, return_inverse=True)
        parts.append(_packed(part, short, known[used]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([*range(blocks), -1], pa.int32()),
            pa.array([0] * blocks + [int(known[0])], pa.int64()),
            pa.array([*parts, settled], pa.binary()),
        ],
        names=["block", "spread", "data"],
    )


def _index_rows(window: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, text in zip(some.column(0).to_pylist(), utf8(some.column(1))):
                    found = window_hashes((text or b"").split(), window)
                    if len(found):
                        ids.append(UNNAMED if doc_id is None else doc_id)
                        hashes.append(found)
                        size += len(text)
                    if size >= SLICE_BYTES or len(ids) >= SLICE_DOCS:
                        yield _slice_rows(ids, hashes, blocks)
                        ids, hashes, size = [], [], 0
        if ids:
            yield _slice_rows(ids, hashes, blocks)

    return run


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block to (id, hash) for each window that a smaller id has too."""

    def of_block(parts: list[bytes]) -> Iterator[pa.RecordBatch]:
        if len(parts) > 1:  # one slice alone has nothing new
            hashes, owners = map(np.concatenate, zip(*map(_unpacked, parts)))
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            again = _repeated(hashes, owners)
            yield _found(owners[again], hashes[again])

    current, parts = None, []
    for batch in batches:
        for block, data in zip(batch.column(0).to_pylist(), batch.column(2)):
            if block == -1:
                ids, hashes = np.frombuffer(data.as_buffer(), np.int64).reshape(2, -1)
                yield _found(ids, hashes)
                continue
            if block != current:
                yield from of_block(parts)
                current, parts = block, []
            parts.append(data.as_py())
    yield from of_block(parts)


def factors(known: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Parse a document into (start, end) of its factors, given which of its windows the reference has."""
    places = np.flatnonzero(known)
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 1)
    starts, lasts = places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)]
    return [(int(start), int(last) + window) for start, last in zip(starts, lasts)]


def _word_remover(window: int):
    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, totals, removed = [], [], []
        hashes, ends = found.values.to_numpy(zero_copy_only=False).view(np.uint64), found.offsets.to_pylist()
        for text, start, end in zip(utf8(texts), ends, ends[1:]):
            words = (text or b"").split()
            totals.append(len(words))
            if end > start:
                drop = np.zeros(len(words), bool)
                for first, after in factors(np.isin(window_hashes(words, window), hashes[start:end]), window):
                    drop[first:after] = True
                words = [word for word, gone in zip(words, drop.tolist()) if not gone]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    return remove


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that an earlier document (smaller id) also has.

    Words are what ASCII white space separates, compared as they are.  Runs are
    judged on the input, not on what is left of it; the first document that has a
    passage keeps it, repeats within that document included.

    Returns every input row with ``text_col`` reduced to the kept words, joined by
    one space, and the columns ``n_words`` (before removing) and ``n_removed``, which
    replace input columns of these names.  A null or empty text has no words and
    becomes an empty text.  ``id_col`` holds integers; rows with the same id count
    as one document, rows without an id as one document after all others.  An empty
    table gives an empty result.

    Runs are compared by 64-bit hashes.  In a corpus of a billion different runs,
    the chance that any two of them are mistaken for each other is about 3 %.
    """
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = (
        source.mapInArrow(_index_rows(window, blocks), "block int, spread long, data binary")
        .repartition("block", "spread")
        .sortWithinPartitions("block")
        .mapInArrow(_look_up, "id long, hash long")
    )
    known = stored(found, "known-passages").groupBy("id").agg(F.collect_list("hash").alias("hashes"))
    rows = docs.select(F.struct("*").alias("row"))
    named = F.coalesce(F.col(f"row.{id_col}").cast("long"), F.lit(UNNAMED))
    result = _word_remover(window)(F.col(f"row.{text_col}"), F.col("hashes"))
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed") or c in (id_col, text_col)]
    return (
        rows.join(known, named == F.col("id"), "left")
        .select("row", result.alias("result"))
        .select(
            *[F.col("result.text").alias(text_col) if c == text_col else F.col("row")[c].alias(c) for c in columns],
            "result.n_words",
            "result.n_removed",
        )
    )
