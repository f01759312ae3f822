"""Score document quality with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Each chunk's byte embeddings are
convolved with learned filters and max-pooled; a hidden layer maps the pooled features to a chunk
logit, and the mean logit is the log-odds that the document is high quality.

Scoring is a single pass with no shuffle. It depends only on the text, so identical texts get the same
score regardless of other columns. Null text is scored as empty text, which is one chunk of padding.
Long texts are processed in batches of chunks to keep memory bounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from sparkspread.llm.text import map_texts
from sparkspread.llm.training import Example, sample_labelled_examples, sigmoid

CHUNK_BYTES = 128
FILTER_BYTES = 6

_MAX_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32
_CHUNKS_PER_BATCH = 32

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.01


@dataclass
class QualityNetwork:
    """The network weights (about 20 KB), serialized with each task."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability (0 to 1) that each full text is high quality."""
        return map_texts(self.probability, text, pa.float64())

    def probability(self, text: bytes) -> float:
        """Return the probability that a single text is high quality."""
        starts, logit_sum = chunk_starts(len(text)), 0.0
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            pooled = self._convolve(
                _extract_chunks(
                    text, starts[batch_start : batch_start + _CHUNKS_PER_BATCH]
                )
            ).max(axis=0)
            logit_sum += float((self._activate(pooled) @ self.output).sum())
        return float(sigmoid(logit_sum / len(starts) + float(self.output_bias[0])))

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the mean log loss gradient with respect to each weight. `chunks` has shape (text, chunk, byte)."""
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._activate(pooled)
        logits = (activations @ self.output).reshape(n_texts, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            (sigmoid(logits) - labels) / len(chunks), chunks_per_text
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to the bytes in each filter's argmax window.
        max_positions = (feature_maps == pooled).argmax(axis=0)
        max_windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(max_windows.ravel(), grad, _PADDING_ID + 1)
                    for grad in grad_embedded.T
                ],
                axis=1,
            ),
            "filters": np.einsum(
                "cfw,cf->wf",
                self.embedding[max_windows].reshape(*pooled.shape, -1),
                grad_pooled,
            ),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": activations.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Embed and convolve the chunks, returning feature maps of shape (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)
        flat = np.ascontiguousarray(windows).reshape(-1, len(self.filters))
        return (flat @ self.filters).reshape(-1, len(chunks), _FILTERS)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 1_000,
) -> QualityNetwork:
    """Fit a network to `labels.quality` on a sample of at most `max_rows` documents and `max_bytes` total bytes.

    Unless the sample contains both classes, every text is scored with the smoothed fraction of
    positive examples, which is 0.5 for an empty sample.
    """
    return train_network(
        sample_labelled_examples(docs, labels, "quality", max_rows, max_bytes), steps
    )


def train_network(
    examples: Sequence[Example], steps: int, seed: int = 0
) -> QualityNetwork:
    """Minimize the log loss with Adam. Each step samples new chunks from the full length of its texts."""
    rng = np.random.default_rng(seed)
    labels = np.array([label for _, label in examples], np.float32)
    network = _init_network(rng, prior=(labels.sum() + 1) / (len(labels) + 2))
    if len(np.unique(labels)) < 2:
        return network
    moments = {name: (0.0, 0.0) for name in vars(network)}
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=_TEXTS_PER_STEP)
        chunks = np.stack(
            [_sample_chunks(examples[index][0], rng) for index in batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / steps))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(chunks, labels[batch_indices]).items():
            exp_avg, exp_avg_sq = moments[name]
            moments[name] = exp_avg, exp_avg_sq = (
                0.9 * exp_avg + 0.1 * gradient,
                0.999 * exp_avg_sq + 0.001 * gradient**2,
            )
            getattr(network, name)[...] -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )
    return network


def chunk_starts(size: int) -> np.ndarray:
    """Return evenly spaced offsets of chunks that overlap by more than the filter width and cover the last byte."""
    last_start = max(size - CHUNK_BYTES, 0)
    n_strides = -(-last_start // _MAX_STRIDE)
    return np.arange(n_strides + 1) * last_start // max(n_strides, 1)


def _extract_chunks(text: bytes, starts: np.ndarray) -> np.ndarray:
    byte_ids = np.frombuffer(text, np.uint8)
    if len(byte_ids) < CHUNK_BYTES:
        byte_ids = np.concatenate(
            [byte_ids, np.full(CHUNK_BYTES - len(byte_ids), _PADDING_ID)]
        )
    return byte_ids[starts[:, None] + np.arange(CHUNK_BYTES)].astype(np.intp)


def _sample_chunks(text: bytes, rng: np.random.Generator) -> np.ndarray:
    """Sample one chunk from each equal-sized segment of the text."""
    relative_offsets = (
        np.arange(_CHUNKS_PER_TEXT) + rng.random(_CHUNKS_PER_TEXT)
    ) / _CHUNKS_PER_TEXT
    return _extract_chunks(
        text, (relative_offsets * max(len(text) - CHUNK_BYTES + 1, 0)).astype(np.intp)
    )


def _init_network(rng: np.random.Generator, prior: float) -> QualityNetwork:
    def init_weights(n_rows: int, n_cols: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (n_rows, n_cols)).astype(np.float32)

    fan_in = FILTER_BYTES * _EMBEDDING_SIZE
    return QualityNetwork(
        embedding=init_weights(_PADDING_ID + 1, _EMBEDDING_SIZE, 0.5),
        filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
        hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=np.zeros(_HIDDEN_UNITS, np.float32),
        output_bias=np.array([np.log(prior / (1 - prior))], np.float32),
    )
