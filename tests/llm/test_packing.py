"""Token pieces against the tokenizer itself, and packing under every capacity."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tidewater.llm.packing import best_fit, pack_pieces, token_pieces
from tidewater.llm.queries import packed_sequences

TEXTS = [
    None, "", " ", "One word.", "ÉCOLE größer!! it's 42 tabs\tand\nlines " * 40, "x" * 5000, "a\x1cb ΟΔΟΣ 漢字 <|endoftext|> don't",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer):
    from tokenizers import Tokenizer

    rows = [(n, text, "old") for n, text in enumerate(TEXTS)] + [(None, "no id", "old"), (3, "One word.", "old")]
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), tokenizer, max_tokens=64)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids"]
    by_doc = defaultdict(list)
    for r in sorted(pieces.where("doc_id <> 3").collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, np.uint32).tolist()
        assert (r.piece, r.start, r.length) == (len(by_doc[r.doc_id]) // 64, len(by_doc[r.doc_id]), len(ids))
        by_doc[r.doc_id] += ids
    encode = Tokenizer.from_file(tokenizer).encode
    assert by_doc == {
        n: encode(text or "", add_special_tokens=False).ids + [0] for n, text in enumerate(TEXTS) if n != 3
    }
    assert pieces.where("doc_id is null or doc_id = 3").count() == 3


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [(2048, 2048, 2048**2), (2048, 3, 2048**2), (2048, 50, 2_000_000)])
def test_no_capacity_is_exceeded(rule, capacity):
    lengths = np.random.default_rng(4).integers(1, 1300, 3000)
    bins, offsets = best_fit(lengths, capacity, (1.0, 0.3, 0.3), rule)
    used = np.stack([np.bincount(bins, weights) for weights in (lengths, np.ones_like(lengths), lengths**2)])
    assert (used <= np.array(capacity)[:, None]).all() and (used[1] > 0).all()
    order = np.lexsort((offsets, bins))
    ends = offsets[order] + lengths[order]
    assert (offsets[order][1:] == np.where(np.diff(bins[order]) == 0, ends[:-1], 0)).all()
    if capacity[1:] == (2048, 2048**2):
        assert used.shape[1] <= 1.005 * lengths.sum() / 2048 + 1


def test_packed_table(spark):
    rows = [(n, n * 37 % 100 + 1, n) for n in range(500)] + [(None, 5, 0)] * 2
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, length long, offset int"), max_tokens=100)
    places = packed.collect()
    assert len(places) == 502 and packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    by_sequence = defaultdict(list)
    for r in places:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for found in by_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 100
    assert pack_pieces(packed.limit(0)).count() == 0


def test_oversized_piece():
    with pytest.raises(ValueError):
        best_fit(np.array([5, 11]), (10, 10, 100))


def test_attention_cost_decides_with_tokens(spark, tokenizer, tmp_path):
    lengths = [1600, 1300, 600, 100]
    docs = spark.createDataFrame([(n, " ".join(["the"] * (n - 1))) for n in lengths], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for packed in (packed_sequences(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        rows = {r.doc_id: r for r in packed.collect()}
        assert [rows[n].length for n in lengths] == lengths
        # By tokens alone the last piece would go to the fuller sequence, that of 1300 and 600.
        assert rows[100].sequence_id == rows[1600].sequence_id != rows[1300].sequence_id == rows[600].sequence_id
