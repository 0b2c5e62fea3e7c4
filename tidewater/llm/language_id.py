"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: the product of their vectors, each rotated by its place.  The
sum of these over a text is the text's profile, and the sum over the training
texts of a language is the language's prototype.  A document gets the language
whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
SYMBOLS = 4096  # letters share vectors modulo this
LETTERS_AT_ONCE = 1 << 18


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Symbol of each character: 0 for all that are no letters."""
    letters = np.array([chr(i).isalpha() for i in range(0x110000)])
    return np.where(letters, np.arange(len(letters)) % (SYMBOLS - 1) + 1, 0).astype(np.int64)


@lru_cache(maxsize=1)
def _symbol_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def _symbols(text: str | None) -> np.ndarray:
    """The letters of a text as symbols, with one 0 before, between and after words."""
    codes = _letter_codes()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]


def _bound(trigrams: np.ndarray) -> np.ndarray:
    """The bound vectors of trigram numbers."""
    vectors = _symbol_vectors()
    first, second, third = trigrams // SYMBOLS**2, trigrams // SYMBOLS % SYMBOLS, trigrams % SYMBOLS
    bound = np.roll(vectors[first], 2, axis=1)
    bound *= np.roll(vectors[second], 1, axis=1)
    bound *= vectors[third]
    return bound.astype(np.float32)


def profiles(texts: list[str | None]) -> np.ndarray:
    """Profile of each text, a row each; zeros for a text without letters."""
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    waiting, size = [], 0

    def add() -> None:
        numbers = np.concatenate([t for _, t in waiting])
        rows = np.repeat(np.arange(len(waiting)), [len(t) for _, t in waiting])
        distinct, inverse = np.unique(numbers, return_inverse=True)
        for at in range(0, len(distinct), 4096):
            part = (inverse >= at) & (inverse < at + 4096)
            width = min(4096, len(distinct) - at)
            counts = np.bincount(rows[part] * width + inverse[part] - at, minlength=len(waiting) * width)
            sums = counts.reshape(len(waiting), width).astype(np.float32) @ _bound(distinct[at : at + width])
            np.add.at(result, [row for row, _ in waiting], sums)
        waiting.clear()

    for row, text in enumerate(texts):
        symbols = _symbols(text)
        if len(symbols) < 3:
            continue
        trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        for at in range(0, len(trigrams), LETTERS_AT_ONCE):
            waiting.append((row, trigrams[at : at + LETTERS_AT_ONCE]))
            size += len(waiting[-1][1])
            if size >= LETTERS_AT_ONCE:
                add()
                size = 0
    if waiting:
        add()
    return result


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and their prototypes of length one."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of each text; ties go to the first language."""
        found = profiles(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = _unit(found) @ self.prototypes.T
        known = found.any(axis=1)
        best = cosines.argmax(axis=1)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.clip(np.where(known, cosines.max(axis=1), 0.0), 0, 1).astype(np.float64)


SHARES = 64  # of a language's documents, ranked apart when training texts are drawn


def _sums(texts: list[str | None], languages: list[str]) -> dict[str, np.ndarray]:
    """The summed profiles of each language, every text weighing the same."""
    units, places = _unit(profiles(texts)).astype(np.float64), np.array(languages, object)
    return {name: units[places == name].sum(axis=0) for name in set(languages)}


def _model(sums: dict[str, np.ndarray]) -> LanguageModel:
    names = sorted(sums)
    bundled = np.array([sums[name] for name in names]).reshape(len(names), DIMENSIONS)
    return LanguageModel(names, _unit(bundled.astype(np.float32)))


def train(texts: list[str | None], languages: list[str]) -> LanguageModel:
    """Bundle the profiles of each language."""
    return _model(_sums(texts, languages))


def _bundled_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and languages to one summed profile per language and task."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            some = batch.slice(at, 64)
            for name, found in _sums(some.column(0).to_pylist(), some.column(1).to_pylist()).items():
                total[name] = total.get(name, 0) + found
    profile = pa.array([found.tobytes() for found in total.values()], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), profile], names=["language", "profile"])


def train_from_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    most_texts: int = 800,
) -> LanguageModel:
    """Train on at most ``most_texts`` documents of each language, chosen by a hash of their id.

    Rows with a null id, text or language are left out.
    """
    usable = docs.where(
        F.col(id_col).isNotNull() & F.col(text_col).isNotNull() & F.col(language_col).isNotNull()
    ).select(F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    # Ranked in shares first, so that a large language is not ranked in one task: each share passes on few ids.
    hashed = usable.select("id", "language", F.xxhash64("id").alias("hash")).withColumn("share", F.pmod("hash", F.lit(SHARES)))
    for keys in (["language", "share"], ["language"]):
        order = Window.partitionBy(*keys).orderBy("hash", "id")
        hashed = hashed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_texts)
    chosen = hashed.select("id", "language").distinct()
    drawn = usable.join(F.broadcast(chosen), ["id", "language"]).select("text", "language")
    sums: dict[str, np.ndarray] = {}
    for row in drawn.mapInArrow(_bundled_batches, "language string, profile binary").toLocalIterator():
        sums[row.language] = sums.get(row.language, 0) + np.frombuffer(row.profile, np.float64)
    return _model(sums)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    The whole text counts.  A null text, or one without a letter, gets ``und``
    and score 0.  Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct("*").alias("row"), identify(text_col).alias("found")).select(*kept, "found.*")
