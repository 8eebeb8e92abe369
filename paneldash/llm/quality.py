"""Quality classifier on learned word and character n-gram vectors.

A document is the average of the vectors of its words, of its four-byte
n-grams and of a marker for each immediately repeated word; a softmax layer
turns the average into class probabilities. Vectors and layer are trained
together by stochastic gradient descent. Since everything before the softmax
is linear, scoring needs one number per feature instead of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash.llm.words import (PADDING, SPACED, bucket, byte_grams, padded_pieces, span_hashes,
                                 word_spans)

BITS = 17
AS_IS = np.arange(256, dtype=np.uint8)
REPEATED = 2 << BITS  # after the words' and the n-grams' features
FEATURES = REPEATED + 1


def _features(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of one kind at a time, with the piece of each."""
    words = word_spans(data, SPACED)
    hashes = span_hashes(data, *words)
    piece = np.searchsorted(starts, words[0], "right") - 1
    yield (hashes >> np.uint64(64 - BITS)).astype(np.int64), piece
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (piece[1:] == piece[:-1])) + 1
    yield np.full(len(again), REPEATED), piece[again]
    grams = bucket(byte_grams(data[PADDING:]), BITS).astype(np.int64) + (1 << BITS)
    sizes = np.append(starts[1:], len(data)) - starts - PADDING
    yield grams, np.repeat(np.arange(len(starts) + 1), np.append(sizes + PADDING, 0))[:len(grams)]


@dataclass
class QualityModel:
    """One weight per feature; the score is the logistic of their average."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality per text. Empty texts score by the bias alone."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for data, starts, owners in padded_pieces(texts, AS_IS):
            for features, piece in _features(data, starts):
                sums = np.bincount(piece, self.weights[features], len(starts))
                np.add.at(total, owners, sums)
                np.add.at(count, owners, np.bincount(piece, minlength=len(starts)))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, documents_read: int = 24_000, rate: float = 0.5,
          seed: int = 1) -> QualityModel:
    """Fit vectors of ``size`` numbers and the softmax layer to labels 0 and 1.

    Small samples are passed over more often, until ``documents_read`` in all.
    Without texts the model scores everything one half.
    """
    bags: dict[int, list[np.ndarray]] = {}
    for data, starts, owners in padded_pieces(texts, AS_IS):
        for features, piece in _features(data, starts):
            bounds = np.searchsorted(piece, np.arange(len(starts) + 1))
            for i, owner in enumerate(owners):
                bags.setdefault(int(owner), []).append(features[bounds[i]:bounds[i + 1]])
    docs = []
    for owner, parts in bags.items():
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        if len(found):
            docs.append((found, (counts / counts.sum()).astype(np.float32), labels[owner]))
    rng = np.random.default_rng(seed)
    epochs = max(1, round(documents_read / max(len(docs), 1)))
    vectors = rng.uniform(-1 / size, 1 / size, (FEATURES, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = max(1, epochs * len(docs))
    for step, i in enumerate(np.concatenate(
            [np.empty(0, int), *(rng.permutation(len(docs)) for _ in range(epochs))])):
        found, share, label = docs[i]
        mean = share @ vectors[found]
        odds = mean @ layer + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        pull = rate * (1 - step / steps)
        back = layer @ error
        layer -= pull * np.outer(mean, error)
        bias -= 0.1 * pull * error
        # Each feature moves by its share, scaled so that rare features learn too.
        vectors[found] -= (pull * np.sqrt(share))[:, None] * back
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def add_scores(docs: DataFrame, model, text: str = "text", name: str = "score") -> DataFrame:
    """Add a model's score of each row's whole text; null texts count as empty.

    ``model.score`` maps an Arrow array of texts to numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return docs.withColumn(name, score(F.coalesce(F.col(text), F.lit(""))))
