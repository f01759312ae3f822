"""Tests for the quality classifier network. All low-quality text is synthetic."""

import numpy as np
import pytest

from sparkspread.llm import quality
from sparkspread.llm.quality import (
    CHUNK_BYTES,
    FILTER_BYTES,
    QualityNetwork,
    fit_quality_network,
    train_network,
)
from tests.llm.corpus import create_corpus_df, edge_case_documents, generate_text
from tests.support import values


def make_document_text(doc_id: int) -> str:
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    low_quality_variants = {
        0: "### ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(words[:1] * 90),
    }
    return low_quality_variants.get(doc_id % 10, " ".join(words))


@pytest.fixture(scope="module")
def network(spark):
    docs = create_corpus_df(
        spark,
        "documents",
        [(doc_id, make_document_text(doc_id)) for doc_id in range(600)],
    )
    labels = create_corpus_df(
        spark, "labels", [(doc_id, int(doc_id % 10 > 2)) for doc_id in range(600)]
    )
    return fit_quality_network(docs, labels, steps=200)


def test_classifies_unseen_documents_accurately(spark, network):
    docs = create_corpus_df(
        spark,
        "documents",
        [(doc_id, make_document_text(doc_id)) for doc_id in range(1_000, 1_300)],
    )
    scores = values(docs.select("doc_id", network.score("text")))
    assert (
        np.mean([(score >= 0.5) == (doc_id % 10 > 2) for doc_id, score in scores])
        >= 0.98
    )


def test_detects_spam_at_end_of_long_text(network):
    clean_prefix = generate_text(1, 3_000).encode()
    assert (
        network.probability(clean_prefix)
        > 0.9
        > 0.1
        > network.probability(clean_prefix + b"BUY!! NOW### " * 20_000)
    )


def test_scores_every_edge_case_document(spark, network):
    rows = edge_case_documents(0)
    scores = values(
        create_corpus_df(spark, "documents", rows).select("text", network.score("text"))
    )
    assert len(scores) == len(rows)
    assert all(
        0 <= score == pytest.approx(network.probability((text or "").encode()))
        for text, score in scores
    )
    assert (
        create_corpus_df(spark, "documents").select(network.score("text")).collect()
        == []
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    network = fit_quality_network(
        create_corpus_df(spark, "documents", [(1, "a"), (2, "b")]),
        create_corpus_df(spark, "labels", labels),
    )
    assert (
        network.probability(b"")
        == network.probability(b"x" * 999)
        == pytest.approx(expected)
    )


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 244, 245, 10_007])
def test_chunks_cover_every_filter_window(size):
    starts = quality.chunk_starts(size)
    assert (starts[0], starts[-1]) == (0, max(size - CHUNK_BYTES, 0))
    assert all(
        0 < stride <= CHUNK_BYTES - FILTER_BYTES + 1 for stride in np.diff(starts)
    )


def test_gradients_match_finite_differences():
    texts = [generate_text(seed, 99).encode()[:CHUNK_BYTES] for seed in range(4)]
    labels = np.array([0, 1, 1, 0])
    trained = train_network(list(zip(texts, labels)), steps=5)
    network = QualityNetwork(
        **{name: weights.astype(float) for name, weights in vars(trained).items()}
    )
    chunks = np.array([[list(text)] for text in texts])

    def compute_loss() -> float:
        return -np.mean(
            [
                np.log(abs(1 - label - network.probability(text)))
                for text, label in zip(texts, labels)
            ]
        )

    for name, gradient in network.gradients(chunks, labels).items():
        perturbation = 1e-7 * np.random.default_rng(0).normal(size=gradient.shape)
        loss_before = compute_loss()
        getattr(network, name)[...] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        ), name
