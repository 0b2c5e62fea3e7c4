"""SentencePiece encoding and decoding with a Viterbi pass shared by common prefixes.

The distinct words of a batch are sorted, which lists the leaves of their trie
depth-first.  The forward table of a word holds, for each prefix, the last piece
of that prefix's segmentation; the next word keeps the entries of the prefix it
shares and computes the rest.

For a byte-pair model the segmentation that merging would give is the only one
in which every two neighbouring pieces are what merging makes of the two alone.
So a piece extends a prefix if it is compatible with the prefix's last piece, and
exactly one does.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
TEXTS_AT_ONCE = 500
WORDS_PER_GENERATION = 300_000
PAIRS_KEPT = 300_000


def _part_pattern(pieces: dict[str, int]) -> re.Pattern:
    """Cuts a text where no piece ever reaches across: the parts are encoded independently.

    That is before spaces, around line ends and tabs that no piece holds, and
    between punctuation and other characters.  A character that some piece joins
    to punctuation after it keeps that punctuation in its part.
    """
    apart = {c for c in "\n\t" if not any(c in piece for piece in pieces)}
    neighbours = {pair for piece in pieces for pair in zip(piece, piece[1:]) if pair[0] != SPACE}
    marks = {c for c in set().union(*pieces) | set(punctuation) if not c.isalnum() and c != SPACE} - apart
    while leading := {a for a, b in neighbours if a in marks and b not in marks}:
        marks -= leading
    joined = {a for a, b in neighbours if a not in marks and b in marks}
    apart, marks, joined = (re.escape("".join(sorted(chars))) for chars in (apart, marks, joined))
    run = f"[^{SPACE}{apart}{marks}{joined}]+"
    parts = [f"{SPACE}*(?:{run}|[{joined}][{marks}]*)+" if joined and marks else f"{SPACE}*{run}", f"{SPACE}+"]
    if marks:
        parts.insert(1, f"{SPACE}*[{marks}]+")
    return re.compile("|".join([*([f"[{apart}]"] if apart else []), *parts]))


class PieceEncoder:
    """Encodes with a SentencePiece byte-pair model file that has byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        pieces = {model.id_to_piece(i): i for i in range(size) if i not in special and not model.is_byte(i)}
        if len(byte_ids) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{path}: needs byte fallback and pieces with spaces at their start only")
        self._ids = pieces
        self._scores = {piece: model.get_score(i) for piece, i in pieces.items()}
        self._bytes = byte_ids
        self._endings: dict = {}  # trie of the pieces read backwards; "" holds the piece itself
        for piece in pieces:
            node = self._endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = piece
        self._parts = _part_pattern(pieces)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._segmented: dict[str, bytes] = {}  # ids of parts
        self._young: dict[str, bytes] = {}  # ids of words with the space before them
        self._old: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours into the best-scored piece until none is left."""
        parts = list(text)
        while True:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        if len(self._pairs) >= PAIRS_KEPT:
            self._pairs.clear()
        fits = self._pairs[left, right] = self._merged(left + right) == [left, right]
        return fits

    def _segment(self, words: list[str]) -> None:
        """Learn the ids of sorted distinct parts of texts."""
        ids, endings, known, compatible = self._ids, self._endings, self._pairs, self._compatible
        before, last = "", [""]  # last[n]: the last piece of the first n characters
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                node, start, found = endings, end, None
                while start and found is None:
                    start -= 1
                    node = node.get(word[start])
                    if node is None:
                        break
                    piece = node.get("")
                    if piece is not None:
                        left = last[start]
                        fits = not start or known.get((left, piece))
                        if fits or fits is None and compatible(left, piece):
                            found = piece
                last.append(found or word[end - 1])  # a character without a piece stands alone
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            packed = array("I")
            for piece in reversed(found):
                if piece in ids:
                    packed.append(ids[piece])
                else:
                    packed.extend([self._bytes[b] for b in piece.encode()])
            self._segmented[word] = packed.tobytes()
            before = word

    def _learn(self, marked: list[str]) -> list[bytes]:
        """Ids of texts whose spaces are marked, by way of their distinct parts."""
        parts = [self._parts.findall(text) for text in marked]
        if len(self._segmented) > WORDS_PER_GENERATION:
            self._segmented.clear()
        self._segment(sorted({part for found in parts for part in found if part not in self._segmented}))
        return [b"".join(map(self._segmented.__getitem__, found)) for found in parts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.split(" ") if text else [] for text in texts]
        # Words after single spaces are looked up; other texts are taken whole.
        whole = [row for row, words in enumerate(split) if "" in words or SPACE in (texts[row] or "")]
        for row in whole:
            split[row] = []
        found = [list(map(self._young.get, words)) for words in split]
        unmet = {word for words, ids in zip(split, found) if None in ids for word, known in zip(words, ids) if known is None}
        self._young.update([(word, self._old[word]) for word in unmet if word in self._old])
        new = [word for word in unmet if word not in self._old]
        self._young.update(zip(new, self._learn([SPACE + word for word in new])))
        result = [
            b"".join(map(self._young.__getitem__, words) if None in ids else ids) for words, ids in zip(split, found)
        ]
        for row, ids in zip(whole, self._learn([SPACE + texts[row].replace(" ", SPACE) for row in whole])):
            result[row] = ids
        if len(self._young) > WORDS_PER_GENERATION:
            self._old, self._young = self._young, {}
        return result


class PieceDecoder:
    """Turns the ids of a SentencePiece model file back into text."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._output = []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                text = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            elif model.is_control(i) or model.is_unknown(i):
                text = b""
            else:
                text = model.id_to_piece(i).replace(SPACE, " ").encode()
            self._output.append(text)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self._output.__getitem__, array("I", ids or b"")))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process for a model file."""
    return PieceEncoder(path)


@lru_cache(maxsize=2)
def piece_decoder(path: str) -> PieceDecoder:
    """The decoder of this worker process for a model file."""
    return PieceDecoder(path)


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of the whole text as little-endian unsigned 32-bit
    integers, and ``exact``, whether decoding them gives the text back.

    ``model`` is a SentencePiece model file that every worker can read.  A null
    or empty text has no ids (an empty value) and is exact.  A text that holds
    the mark for spaces itself is not.  Input columns of these names are replaced.
    """

    @F.arrow_udf("struct<ids:binary,exact:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, decoder, parts = piece_encoder(model), piece_decoder(model), []
        for at in range(0, max(1, len(texts)), TEXTS_AT_ONCE):
            some = texts.slice(at, TEXTS_AT_ONCE).to_pylist()
            ids = encoder.encode(some)
            exact = [decoder.decode(packed) == (text or "") for packed, text in zip(ids, some)]
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())], names=["ids", "exact"]))
        return pa.concat_arrays(parts)

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("ids", "exact")]
    return docs.select(F.struct("*").alias("row"), encode(text_col).alias("found")).select(*kept, "found.*")


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add or replace ``text_col`` with the text of the packed ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = piece_decoder(model)
        return pa.array([decoder.decode(value.as_py()) for value in ids], pa.string())

    return docs.withColumn(text_col, decode(ids_col))
