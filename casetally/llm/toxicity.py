"""A toxicity classifier: logistic regression on hashed n-grams, trained with FTRL-Proximal.

FTRL uses per-coordinate learning rates, and L1 regularization keeps a weight at exactly zero until
its accumulated gradient is large enough. The model is therefore sparse: only a few hundred of the
millions of buckets need to be broadcast. See McMahan et al., "Ad Click Prediction: a View from the
Trenches" (2013).
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm.columns import ASCII_WHITESPACE
from casetally.llm.hashing import WordSpans, combine, mix64
from casetally.llm.tasks import as_strings, batch_by_size
from casetally.llm.training import (
    MAX_EXAMPLES,
    SHARD_BYTES,
    fit,
    sample_labelled_examples,
    sigmoid,
)

BUCKET_BITS = 22
# Distances between paired words: 1 gives bigrams, and larger values give skip-grams.
SKIP_GRAM_DISTANCES = (1, 2, 3)
# Byte lengths of the word prefixes used as stem features, which generalize to unseen word forms.
STEM_BYTES = (4, 5, 6, 7, 8)

# Feature selection thresholds.
MIN_EXAMPLES_PER_FEATURE = 3
MIN_CHI_SQUARE = 16

NUM_EPOCHS = 2
MIN_STEPS_PER_EPOCH = 3000
# Class weight of toxic examples. They are rare, and false negatives cost more than false positives.
TOXIC_WEIGHT = 3

_NUM_BUCKETS = 1 << BUCKET_BITS
_BIAS_INDEX = _NUM_BUCKETS
_SEPARATORS = (ASCII_WHITESPACE + string.punctuation).encode()
# Text length, in words, at which a feature value saturates after two occurrences.
_SHORT_TEXT_WORDS = 16

type Vector = tuple[np.ndarray, np.ndarray]


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text, sorted by row."""

    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _iter_feature_hashes(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indexes and hashes of all occurrences of each feature type."""
    text_indexes, hashes = words.owners, words.hashes
    yield text_indexes, hashes
    for size in STEM_BYTES:
        has_stem = words.lengths >= size
        yield text_indexes[has_stem], mix64(words.prefixes(size)[has_stem], size)
    for distance in SKIP_GRAM_DISTANCES:
        same_text = text_indexes[:-distance] == text_indexes[distance:]
        pair_hashes = combine(hashes[:-distance], hashes[distance:], distance)
        yield text_indexes[distance:][same_text], pair_hashes[same_text]


def features(texts: pa.Array, bucket_mask: np.ndarray | None = None) -> SparseFeatures:
    """Extract hashed features from the lowercased texts, optionally filtered by ``bucket_mask``.

    Counts are normalized by the square root of the text length, so that length alone is not a
    signal but a toxic passage still registers in a long text. Values are capped at 1 so that a
    single repeated word cannot dominate the score.
    """
    words = WordSpans.split(
        pa.array([text.lower() for text in as_strings(texts)]), _SEPARATORS
    )
    packed_keys = []
    for text_indexes, hashes in _iter_feature_hashes(words):
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        selected = (
            slice(None) if bucket_mask is None else np.flatnonzero(bucket_mask[buckets])
        )
        packed_keys.append(text_indexes[selected] << BUCKET_BITS | buckets[selected])
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_indexes = unique_keys >> BUCKET_BITS
    values = np.minimum(
        counts / (1 + np.sqrt(words.counts / _SHORT_TEXT_WORDS))[text_indexes], 1
    )
    return SparseFeatures(
        text_indexes,
        (unique_keys % _NUM_BUCKETS).astype(np.int32),
        values.astype(np.float32),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores only ``buckets`` with non-zero ``weights``."""

    buckets: np.ndarray
    weights: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(_NUM_BUCKETS + 1, np.float32)
        dense_weights[self.buckets] = self.weights
        return dense_weights

    @cached_property
    def _is_weighted(self) -> np.ndarray:
        return self._table != 0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indexes, buckets, values = features(texts, self._is_weighted)
        dot_products = np.bincount(
            text_indexes, self._table[buckets] * values, len(texts)
        )
        return sigmoid(dot_products + float(self._table[_BIAS_INDEX]))


def _vectorize(texts: pa.Array) -> Iterator[Vector]:
    """Yield a sparse ``(buckets, values)`` vector for each text, with the bias term appended."""
    for batch in batch_by_size(texts):
        text_indexes, buckets, values = features(batch)
        row_ends = np.searchsorted(text_indexes, np.arange(1, len(batch)))
        for row_buckets, row_values in zip(
            np.split(buckets, row_ends), np.split(values, row_ends), strict=True
        ):
            yield np.append(row_buckets, np.int32(_BIAS_INDEX)), np.append(
                row_values, np.float32(1)
            )


def _select_features(
    vectors: list[Vector], labels: np.ndarray, active_buckets: np.ndarray
) -> list[Vector]:
    """Keep the bias, ``active_buckets`` and buckets that pass a chi-square test against the label.

    Nearly all n-grams occur only once, and keeping them would cause overfitting.
    """
    doc_freq, toxic_freq = np.zeros((2, _NUM_BUCKETS + 1), np.float32)
    for (buckets, _), label in zip(vectors, labels, strict=True):
        doc_freq[buckets] += 1
        toxic_freq[buckets] += label
    candidates = np.flatnonzero(doc_freq >= MIN_EXAMPLES_PER_FEATURE)
    toxic_rate = labels.mean()
    doc_freq = doc_freq[candidates]
    toxic_freq = toxic_freq[candidates]
    variance = doc_freq * (1 - doc_freq / len(labels)) * toxic_rate * (1 - toxic_rate)
    significant_buckets = candidates[
        (toxic_freq - doc_freq * toxic_rate) ** 2 > MIN_CHI_SQUARE * variance
    ]
    is_selected = np.zeros(_NUM_BUCKETS + 1, np.bool_)
    is_selected[[_BIAS_INDEX, *active_buckets, *significant_buckets]] = True
    return [
        (buckets[is_selected[buckets]], values[is_selected[buckets]])
        for buckets, values in vectors
    ]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal learner. Per bucket, ``z`` sums adjusted gradients and ``n`` squared gradients.

    A bucket's learning rate is ``alpha / (beta + sqrt(n))``, and its weight is zero while
    ``abs(z) <= l1``. Only buckets with non-zero weights are retained between epochs.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 1.0
    l2: float = 0.01
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    z: np.ndarray = field(default_factory=lambda: np.zeros(0))
    n: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the closed-form weights that minimize the cumulative regularized loss."""
        return (np.clip(z, -self.l1, self.l1) - z) / self._stiffness(n)

    def _stiffness(self, n: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2

    def model(self) -> ToxicityModel:
        weights = self.weights(self.z, self.n)
        return ToxicityModel(self.buckets[weights != 0], weights[weights != 0])

    def trained(self, texts: pa.Array, labels: np.ndarray, seed: Sequence[int]) -> Self:
        """Return a copy trained on shuffled examples for at least ``MIN_STEPS_PER_EPOCH`` steps."""
        vectors = _select_features(list(_vectorize(texts)), labels, self.buckets)
        rng = np.random.default_rng(seed)
        sample_weights = 1 + (TOXIC_WEIGHT - 1) * labels
        dense_z, dense_n = np.zeros((2, _NUM_BUCKETS + 1), np.float32)
        dense_z[self.buckets], dense_n[self.buckets] = self.z, self.n
        for _ in range(math.ceil(MIN_STEPS_PER_EPOCH / len(vectors))):
            for i in rng.permutation(len(vectors)):
                buckets, values = vectors[i]
                z = dense_z.take(buckets)
                n = dense_n.take(buckets)
                weights = self.weights(z, n)
                error = sigmoid(weights @ values) - labels[i]
                gradient = float(sample_weights[i] * error) * values
                new_n = n + gradient**2
                dense_z[buckets] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
                dense_n[buckets] = new_n
        active_buckets = np.flatnonzero(np.abs(dense_z) > self.l1).astype(np.int32)
        return replace(
            self,
            buckets=active_buckets,
            z=dense_z[active_buckets],
            n=dense_n[active_buckets],
        )

    def mixed(self, replicas: Sequence[Self]) -> Self:
        """Average the replicas' weights and ``n``, then solve for the corresponding ``z``."""
        buckets = np.unique(np.concatenate([replica.buckets for replica in replicas]))
        weights, n = np.zeros((2, len(buckets)))
        for replica in replicas:
            indexes = np.searchsorted(buckets, replica.buckets)
            weights[indexes] += self.weights(replica.z, replica.n) / len(replicas)
            n[indexes] += replica.n / len(replicas)
        z = -weights * self._stiffness(n) - np.sign(weights) * self.l1
        return replace(self, buckets=buckets, z=z, n=n)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most ``max_examples`` labelled documents.

    See ``sample_labelled_examples`` for the format of ``labels``. With no labels, the model scores
    every text 0.5. Apply the model with ``training.classify``; a text without words is scored by
    the bias term alone.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    return fit(Ftrl(), examples, NUM_EPOCHS, shard_bytes).model()
