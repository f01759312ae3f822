"""Toxicity classification using logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013). Each feature has its own learning
rate, and the L1 penalty keeps uninformative weights at exactly zero, so that only a small, sparse
weight vector is broadcast.

Scoring is a single pass without a shuffle. It uses only the full text, so identical texts get the same
score regardless of other columns. Features encode presence rather than frequency, so a long text does
not dilute an insult. A null or empty text has no features and is scored by the intercept alone.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from sparkspread.llm.text import map_texts, hash_words
from sparkspread.llm.training import Example, sample_labelled_examples, sigmoid

# Feature index layout: word hash buckets, then word-pair hash buckets, then the intercept.
_HASH_BITS = 21
_PAIR_FEATURE_OFFSET = 1 << _HASH_BITS
_INTERCEPT_INDEX = 2 << _HASH_BITS

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 5
# Distance 1 produces bigrams; distances 2 and 3 produce skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Pairs far outnumber words, so more of them appear predictive by chance.
_PAIR_DISCOUNT = 0.3
_PRIOR_DOCUMENTS = 8


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 6

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss; zero unless the FTRL accumulator has |z| > l1."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of nonzero weights, sorted by feature index with the intercept last. The hash range bounds its size."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability, from 0 to 1, that each full text is toxic."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.features, self.weights)
        )
        return map_texts(
            lambda value: ToxicityModel(*broadcast_model.value).probability(value),
            text,
            pa.float64(),
        )

    def probability(self, text: bytes) -> float:
        """Return the probability that a single text is toxic."""
        text_features = extract_hashed_features(text)
        indices = np.searchsorted(self.features, text_features)
        return float(
            sigmoid(
                self.weights[
                    np.unique(indices[self.features[indices] == text_features])
                ].sum()
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Fit a model to predict `labels.toxic`, using at most `max_rows` documents and `max_bytes` of text in total.

    Training needs examples of both classes. Otherwise every text is scored as the smoothed
    fraction of toxic examples, which is 1/3 for an empty sample.
    """
    return train_model(
        sample_labelled_examples(docs, labels, "toxic", max_rows, max_bytes), settings
    )


def train_model(examples: Sequence[Example], settings: FtrlSettings) -> ToxicityModel:
    """Run FTRL-proximal over the examples, one at a time, in the given order."""
    n_toxic = sum(label for _, label in examples)
    if n_toxic in (0, len(examples)):
        return ToxicityModel(
            np.array([_INTERCEPT_INDEX]),
            np.log([(n_toxic + 1) / (len(examples) - n_toxic + 2)]),
        )
    feature_values = _compute_feature_values(examples)
    hashed_features = (extract_hashed_features(text) for text, _ in examples)
    feature_indices = [
        np.unique(indices[feature_values[indices] > 0]).astype(np.int32)
        for indices in hashed_features
    ]

    z, grad_sq_sum = np.zeros((2, len(feature_values)), np.float32)
    for _ in range(settings.epochs):
        for indices, (_, label) in zip(feature_indices, examples):
            x = feature_values[indices]
            prev_z = z[indices]
            prev_sq_sum = grad_sq_sum[indices]
            weights = settings.weights(prev_z, prev_sq_sum)
            gradient = (sigmoid(weights @ x) - label) * x
            grad_sq_sum[indices] = new_sq_sum = prev_sq_sum + gradient**2
            z[indices] = (
                prev_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                / settings.alpha
                * weights
            )
    selected = np.union1d(np.flatnonzero(np.abs(z) > settings.l1), _INTERCEPT_INDEX)
    return ToxicityModel(
        selected,
        (
            settings.weights(z[selected], grad_sq_sum[selected])
            * feature_values[selected]
        ).astype(float),
    )


def extract_hashed_features(text: bytes) -> np.ndarray:
    """Return feature indices for a text's words, stems, bigrams, skip-grams and the intercept, including duplicates."""
    words = _WORD_PATTERN.findall(text.decode(errors="replace").lower())
    unigrams = hash_words(words)
    stems = ~hash_words(
        [word[:_STEM_LENGTH] for word in words if len(word) > _STEM_LENGTH]
    )
    pairs = [
        (unigrams[:-distance] + np.uint64(distance)) * _HASH_MULTIPLIER
        + unigrams[distance:]
        for distance in _PAIR_DISTANCES
    ]
    return np.concatenate(
        [
            _hash_to_buckets([unigrams, stems]),
            _PAIR_FEATURE_OFFSET + _hash_to_buckets(pairs),
            [_INTERCEPT_INDEX],
        ]
    )


def _hash_to_buckets(hashes: Sequence[np.ndarray]) -> np.ndarray:
    return (
        np.concatenate(hashes) * _HASH_MULTIPLIER >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)


def _compute_feature_values(examples: Sequence[Example]) -> np.ndarray:
    """Return the value each feature takes when present; 0 if it was seen only once or mostly in non-toxic texts.

    The value grows with how much the feature raises the log-odds of toxicity, following Wang and Manning
    (ACL 2012). Otherwise a long text's toxicity would also be attributed to its thousands of harmless words.
    """
    non_toxic, toxic = counts = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
    for text, label in examples:
        counts[label, extract_hashed_features(text)] += 1
    is_rare = non_toxic + toxic < 2
    prior_odds = toxic[_INTERCEPT_INDEX] / non_toxic[_INTERCEPT_INDEX]
    counts += _PRIOR_DOCUMENTS * counts[:, [_INTERCEPT_INDEX]] / len(examples)
    toxic /= prior_odds * non_toxic
    feature_values = np.log(toxic.clip(min=1, out=toxic)) ** 2 / 3
    feature_values[_PAIR_FEATURE_OFFSET:] *= _PAIR_DISCOUNT
    feature_values[is_rare], feature_values[_INTERCEPT_INDEX] = 0, 1
    return feature_values
