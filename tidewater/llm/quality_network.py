"""A byte-level convolutional network that scores whole documents for quality.

Filters run over the raw UTF-8 bytes.  Their responses are max-pooled within
chunks of a document that overlap by half and together cover all of it; the mean
and the maximum over the chunks feed one logistic unit.  The first layer has one
weight per filter, place and byte value, so a response is a sum of table look-ups
and needs no matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import utf8

HALF_CHUNK = 256  # positions; a chunk is two neighbouring halves
WIDTH = 6  # bytes under a filter
FILTERS = 24
BLOCK = 1 << 13  # positions whose responses are held at once


@dataclass(frozen=True)
class QualityNetwork:
    """``filters[place, byte, filter]``, and the weights of the pooled responses and the bias."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def _responses(self, data: np.ndarray) -> np.ndarray:
        """Response of each filter at each position that has ``WIDTH`` bytes left."""
        count = len(data) - WIDTH + 1
        total = self.filters[0].take(data[:count], axis=0)
        for place in range(1, WIDTH):
            total += self.filters[place].take(data[place : place + count], axis=0)
        return total

    def _halves(self, data: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each half chunk."""
        maxima = []
        for at in range(0, len(data) - WIDTH + 1, BLOCK):
            found = self._responses(data[at : at + BLOCK + WIDTH - 1])
            maxima.append(np.maximum.reduceat(found, np.arange(0, len(found), HALF_CHUNK), axis=0))
        return np.concatenate(maxima)

    def features(self, text: bytes | None) -> np.ndarray:
        """Mean and maximum over the chunks of a document."""
        halves = self._halves(_padded(text))
        chunks = np.maximum(halves[1:], halves[:-1]) if len(halves) > 1 else halves
        return np.concatenate([chunks.mean(axis=0), chunks.max(axis=0)])

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        pooled = np.array([self.features(text) for text in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30).astype(np.float64)))


def _padded(text: bytes | None) -> np.ndarray:
    """The bytes of a text with zeros, so that every byte starts a filter position."""
    return np.frombuffer((text or b"") + bytes(WIDTH), np.uint8)


def _training_chunks(texts: list[bytes | None], per_text: int, random: np.random.Generator):
    """Up to ``per_text`` chunks of each text: their bytes, and the text each belongs to."""
    size = 2 * HALF_CHUNK + WIDTH - 1
    chunks, owners = [], []
    for owner, text in enumerate(texts):
        data = _padded(text)
        starts = np.arange(0, max(1, len(data) - WIDTH - HALF_CHUNK), HALF_CHUNK)
        if len(starts) > per_text:
            starts = random.choice(starts, per_text, replace=False)
        for start in starts:
            part = data[start : start + size]
            chunks.append(np.pad(part, (0, size - len(part)), mode="wrap"))
            owners.append(owner)
    return np.array(chunks, np.uint8), np.array(owners)


def train(
    texts: list[bytes | None],
    labels: np.ndarray,
    epochs: int = 6,
    chunks_per_text: int = 4,
    texts_per_step: int = 48,
    rate: float = 0.02,
    seed: int = 7,
) -> QualityNetwork:
    """Fit the network by gradient descent (Adam) on labelled texts.

    Filters start as byte strings found in the training texts.  Both labels
    weigh the same in the filters' gradients; the bias is set at the end so
    that the scores follow the labels' real shares.  With no texts, or a single
    label, the network returns that label's share for everything.
    """
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float64)
    network = QualityNetwork(
        np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS, np.float32), 0.0
    )
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return replace(network, bias=float(np.log(share / (1 - share))))

    chunks, owners = _training_chunks(texts, chunks_per_text, random)
    filters, weights, bias = network.filters, random.normal(0, 0.05, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32)
    for number in range(FILTERS):  # half of the starting strings come from either label
        own = np.flatnonzero(labels[owners] == number % 2)
        chunk, at = chunks[random.choice(own)], random.integers(0, HALF_CHUNK)
        filters[np.arange(WIDTH), chunk[at : at + WIDTH], number] = 1.0
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    parameters = [filters, weights, bias]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    for _ in range(epochs):
        for picked in np.array_split(random.permutation(len(texts)), -(-len(texts) // texts_per_step)):
            network = QualityNetwork(filters, weights, float(bias[0]))
            counts = (bounds[picked + 1] - bounds[picked]).astype(np.int64)
            rows = np.concatenate([np.arange(bounds[p], bounds[p + 1]) for p in picked])
            begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
            places = np.empty((len(rows), FILTERS), np.int64)
            pooled = np.empty((len(rows), FILTERS), np.float32)
            for i, row in enumerate(rows):
                found = network._responses(chunks[row])
                places[i] = found.argmax(axis=0)
                pooled[i] = found[places[i], np.arange(FILTERS)]
            mean = np.add.reduceat(pooled, begins, axis=0) / counts[:, None]
            largest = np.maximum.reduceat(pooled, begins, axis=0)
            inputs = np.concatenate([mean, largest], axis=1)
            scores = 1 / (1 + np.exp(-np.clip(inputs @ weights + bias[0], -30, 30)))
            error = ((scores - labels[picked]) * balance[picked] / len(picked)).astype(np.float32)
            owner = np.repeat(np.arange(len(picked)), counts)
            down = error[owner, None] * (
                weights[:FILTERS] / counts[owner, None] + weights[FILTERS:] * (pooled == largest[owner])
            )
            gradient = np.zeros_like(filters)
            for place in range(WIDTH):
                byte = np.take_along_axis(chunks[rows], places + place, axis=1)
                np.add.at(gradient[place], (byte, np.arange(FILTERS)[None, :]), down)
            step += 1
            for p, g, m, v in zip(parameters, [gradient, inputs.T @ error, error.sum(keepdims=True)], first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (np.square(g) - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return _with_real_shares(QualityNetwork(filters, weights, float(bias[0])), texts, labels)


def _with_real_shares(network: QualityNetwork, texts: list[bytes | None], labels: np.ndarray) -> QualityNetwork:
    """Refit the logistic unit on the whole training texts, with every text weighing the same."""
    inputs = np.array([network.features(text) for text in texts], np.float64)
    centre, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    inputs = np.c_[(inputs - centre) / scale, np.ones(len(inputs))]
    fitted = np.zeros(inputs.shape[1])
    ridge = np.diag([0.5] * (len(fitted) - 1) + [0.0])
    for _ in range(12):  # Newton steps
        scores = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        slope = inputs.T @ (scores - labels) + ridge @ fitted
        curve = (inputs * (scores * (1 - scores) + 1e-6)[:, None]).T @ inputs + ridge
        fitted -= np.linalg.solve(curve, slope)
    weights = fitted[:-1] / scale
    return QualityNetwork(network.filters, weights.astype(np.float32), float(fitted[-1] - weights @ centre))


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_texts: int = 3000,
) -> QualityNetwork:
    """Train on at most ``most_texts`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label are left out; of repeated ids one row counts.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_texts)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .dropDuplicates(["id"])
        .sort("id")
        .collect()
    )
    return train([(r.text or "").encode() for r in rows], np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, network: QualityNetwork, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is of good quality.

    The whole text counts.  A null text is scored as an empty one.  An input
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(utf8(texts)), pa.float64())

    return docs.withColumn("score", score(text_col))
