"""Token ids of whole texts, encoding each distinct word once per worker.

Meant for tokenizers that lower-case texts, treat white space only as a
separator and keep letters apart from punctuation: the ids of a text are then
the ids of its words in order.  Most words of a corpus repeat, so a worker keeps
the ids of words it has met, in two generations of bounded size.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np

WORDS_PER_GENERATION = 400_000
ENDINGS = ".,;:!?*$%&#|\"()"  # punctuation that often ends a word
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python but not to tokenizers
PROBES = ("One two,", "Three.", "ÉCOLE größer!!", "ein*** ß", "don't", "a1 b-c")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._symbols = self._tokenizer.model, _byte_symbols()
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        probe = " \n".join(PROBES)
        if self.encode(probe).tolist() != self._tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{path}: this tokenizer does not encode words independently in lower case")

    def _whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's full path."""
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of a lower-case run of letters, or of punctuation, which the vocabulary merges as a whole."""
        ids = self._young.get(run)
        if ids is None:
            symbols = run if run.isascii() else "".join([self._symbols[b] for b in run.encode()])
            ids = self._young[run] = array("I", [token.id for token in self._model.tokenize(symbols)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a word that the young generation lacks."""
        ids = self._old.get(word)
        if ids is None:
            low = word.lower()
            stem = low.rstrip(ENDINGS)
            if stem.isalpha() and (low.isascii() or "Σ" not in word and unicodedata.is_normalized("NFC", word)):
                ids = self._run(stem)
                if len(stem) < len(low):
                    ids += self._run(low[len(stem) :])
            else:
                ids = self._whole(word)
        self._young[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        if any(mark in text for mark in SEPARATORS):
            return np.frombuffer(self._whole(text), np.uint32)
        words = text.split()
        ids = list(map(self._young.get, words))
        if None in ids:
            ids = [self._word(word) if found is None else found for word, found in zip(words, ids)]
            if len(self._young) > WORDS_PER_GENERATION:
                self._old, self._young = self._young, {}
        return np.frombuffer(b"".join(ids), np.uint32)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return WordEncoder(path)
