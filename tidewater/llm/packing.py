"""Cutting documents into token pieces and packing pieces into training sequences.

Packing is vector best-fit: each open sequence has a residual capacity in tokens,
in documents and in attention cost (the sum of squared piece lengths).  Pieces
are placed longest first; among the sequences where a piece fits in every
dimension, a weighted score of the residuals picks one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.staging import stored
from tidewater.llm.word_ids import word_encoder

TOKENS_PER_GROUP = 1 << 23
PIECES_PER_GROUP = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, text_col: str = "text", max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut them every ``max_tokens`` ids.

    ``tokenizer`` is a file of the ``tokenizers`` library that every worker can
    read.  Returns one row per piece: the input columns without the text, and
    ``piece`` (from 0), ``start`` (ids before it in its document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers), which replace input
    columns of these names.  A null or empty text gives one piece: ``end_id``.
    """

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoder, ending = word_encoder(tokenizer), np.array([end_id], np.uint32)
        starts, lengths, ids, counts = [], [], [], []
        for text in texts:
            found = np.concatenate([encoder.encode(text.as_py() or ""), ending])
            cuts = range(0, len(found), max_tokens)
            parts = [found[c : c + max_tokens] for c in cuts]
            starts += cuts
            lengths += map(len, parts)
            ids += [p.tobytes() for p in parts]
            counts.append(len(parts))
        numbers = np.concatenate([np.arange(n) for n in counts]) if counts else []
        pieces = pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
            names=["piece", "start", "length", "ids"],
        )
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pieces)

    new = ("piece", "start", "length", "ids")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_col, *new)]
    return (
        docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), F.explode(cut(text_col)).alias("cut"))
        .select(*kept, "cut.*")
    )


def best_fit(
    lengths: np.ndarray,
    capacity: tuple[int, int, int],
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.

    ``capacity`` limits tokens, documents and attention cost per bin.  ``rule``
    is ``"norm"``, which takes the bin whose weighted residual would be smallest
    afterwards, or ``"dot"``, which takes the bin whose residual points most the
    way of the piece's demand.  A piece that exceeds a capacity by itself is an
    error.  Bins that no piece can enter any more are closed.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    if not len(lengths):
        return bins, offsets
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    if (demands.max(axis=1) > capacity).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    least = demands.min(axis=1).tolist()
    scale = [(d, w / capacity[d] ** 2) for d, w in enumerate(weights) if w]
    room = np.empty((3, 1024), np.int64)  # residual capacities of the open bins
    numbers, used, opened = np.empty(1024, np.int64), 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = demands[:, item].tolist()
        tokens, documents, attention = room[:, :used]
        fits = np.flatnonzero((tokens >= need[0]) & (documents >= need[1]) & (attention >= need[2]))
        if len(fits):
            free = room[:, fits]
            if rule == "norm":
                at = int(fits[sum(w * np.square((free[d] - need[d]).astype(np.float64)) for d, w in scale).argmin()])
            else:
                at = int(fits[sum(w * need[d] * free[d] for d, w in scale).argmax()])
        else:
            if used == room.shape[1]:
                room, numbers = np.concatenate([room, room], axis=1), np.concatenate([numbers, numbers])
            at, used = used, used + 1
            room[:, at], numbers[at] = capacity, opened
            opened += 1
        bins[item], offsets[item] = numbers[at], capacity[0] - room[0, at]
        room[:, at] -= demands[:, item]
        if any(left < smallest for left, smallest in zip(room[:, at].tolist(), least)):
            used -= 1  # the last open bin takes the closed one's place
            room[:, at], numbers[at] = room[:, used], numbers[used]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    max_pieces: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "norm",
) -> DataFrame:
    """Assign pieces (column ``length``) to sequences of at most ``max_tokens`` tokens.

    A sequence also holds at most ``max_pieces`` pieces and at most
    ``max_attention`` summed squared length; unset, neither binds.  Returns all
    rows with ``sequence_id`` and ``offset``, the piece's place in its sequence.
    An empty table gives an empty result.

    The pieces are spread evenly over groups of some eight million tokens, and
    each group is packed by one task, so only the last sequences of a group can
    be left half empty.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    total = pieces.agg(F.sum("length").alias("tokens"), F.count("*").alias("pieces")).first()
    groups = max(1, -(-(total.tokens or 0) // TOKENS_PER_GROUP), -(-total.pieces // PIECES_PER_GROUP))
    capacity = (max_tokens, max_pieces or max_tokens, max_attention or max_tokens**2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            group = TaskContext.get().partitionId()
            lengths = np.concatenate([b.column("length").to_numpy(zero_copy_only=False) for b in batches]).astype(np.int64)
            bins, offsets = best_fit(lengths, capacity, weights, rule)
            bins, at = bins + (group << 32), 0
            for batch in batches:
                part = slice(at, at := at + batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(bins[part]), pa.array(offsets[part])],
                    names=[*batch.schema.names, "sequence_id", "offset"],
                )

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.repartition(int(groups)).mapInArrow(pack, schema)
