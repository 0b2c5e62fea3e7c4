"""SentencePiece ids against the library's own, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tidewater.llm.piece_ids import PieceEncoder, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    draw = random.Random(6)
    parts = [*"aAéßı’'.!0²▁漢😀 \n\t\0", "the", "ing", "  ", "    ", "aaaa", "<s>", "<0x0A>", "\r\n", "interesting"]
    return ["", " ", "a" * 3000, *("".join(draw.choices(parts, k=draw.randrange(50))) for _ in range(1500))]


def test_same_ids_as_the_library(model):
    import sentencepiece

    expected = sentencepiece.SentencePieceProcessor(model_file=model).encode(texts(), num_threads=1)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in PieceEncoder(model).encode(texts())] == expected


def test_round_trip(spark, model):
    rows = [(text.replace("▁", "_"), "old") for text in texts()] + [(None, "old")]
    encoded = encode_pieces(spark.createDataFrame(rows, "text string, ids string"), model)
    decoded = decode_pieces(encoded, model, text_col="decoded")
    assert decoded.columns == ["text", "ids", "exact", "decoded"]
    assert all(r.exact and r.decoded == (r.text or "") for r in decoded.collect())
    assert encode_pieces(encoded.limit(0), model).count() == 0
