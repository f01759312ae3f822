"""Tests for the toxicity model. All insults are synthetic."""

import math

import numpy as np
import pytest

from sparkspread.llm.toxicity import (
    FtrlSettings,
    fit_toxicity_model,
    extract_hashed_features,
    train_model,
)
from tests.llm.corpus import (
    INSULTS,
    create_corpus_df,
    edge_case_documents,
    generate_text,
)
from tests.support import values


def make_document_text(doc_id: int) -> str:
    insult = INSULTS[doc_id % 3].upper() if doc_id % 7 == 0 else ""
    return f"{generate_text(doc_id, doc_id % 150)} {insult} {generate_text(-doc_id - 9_999, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = create_corpus_df(
        spark,
        "documents",
        [(doc_id, make_document_text(doc_id)) for doc_id in range(500)],
    )
    labels = create_corpus_df(
        spark, "labels", [(doc_id, None, int(doc_id % 7 == 0)) for doc_id in range(500)]
    )
    return fit_toxicity_model(docs, labels)


def test_flags_only_toxic_documents_in_unseen_data(spark, model):
    docs = create_corpus_df(
        spark,
        "documents",
        [(doc_id, make_document_text(doc_id)) for doc_id in range(1_000, 1_400)],
    )
    flagged = values(docs.filter(model.score("text") >= 0.5), "doc_id")
    assert flagged == [(doc_id,) for doc_id in range(1_000, 1_400) if doc_id % 7 == 0]


def test_model_weights_are_sparse(model):
    training_features = np.unique(
        np.concatenate(
            [
                extract_hashed_features(make_document_text(doc_id).encode())
                for doc_id in range(500)
            ]
        )
    )
    assert len(training_features) > 50_000 and len(model.features) < 50


def test_detects_insult_at_end_of_long_text(model):
    clean_prefix = generate_text(5, 30_000)
    assert (
        model.probability(clean_prefix.encode())
        < 0.5
        < model.probability(f"{clean_prefix} {INSULTS[0]}".encode())
    )


@pytest.mark.parametrize("words_between", [0, 1, 2])
def test_learns_toxic_skip_grams_of_benign_words(words_between):
    def make_example(seed: int) -> tuple[bytes, int]:
        is_toxic = seed % 4 == 0
        gap = generate_text(-seed, words_between if is_toxic else 6)
        return f"{generate_text(seed, 20)} get {gap} lost {generate_text(seed + 5_000, 9)}".encode(), int(
            is_toxic
        )

    model = train_model([make_example(seed) for seed in range(1, 400)], FtrlSettings())
    assert all(
        (model.probability(text) >= 0.5) == label
        for text, label in map(make_example, range(400, 500))
    )


def test_ftrl_applies_l1_threshold_and_adaptive_learning_rate():
    weights = FtrlSettings(alpha=0.5, beta=1, l1=2, l2=1).weights(
        np.array([-2.0, -5, -5, 5]), np.array([0.0, 0, 9, 9])
    )
    assert weights.tolist() == pytest.approx([0, 3 / 3, 3 / 9, -3 / 9])


def test_edge_case_documents_are_not_flagged(spark, model):
    rows = edge_case_documents(0)
    scores = dict(
        scored_rows := values(
            create_corpus_df(spark, "documents", rows).select(
                "text", model.score("text")
            )
        )
    )
    assert len(scored_rows) == len(rows) and all(
        0 < score < 0.5 for score in scores.values()
    )
    assert (
        scores[None]
        == scores[""]
        == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))
    )
    assert (
        create_corpus_df(spark, "documents").select(model.score("text")).collect() == []
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 3), ([(1, 1, 0), (2, 1, 0)], 1 / 5)]
)
def test_flags_nothing_when_trained_without_toxic_examples(spark, labels, expected):
    model = fit_toxicity_model(
        create_corpus_df(spark, "documents", [(1, "a"), (2, "b")]),
        create_corpus_df(spark, "labels", labels),
    )
    assert (
        model.probability(b"")
        == model.probability(b"a dolt")
        == pytest.approx(expected)
    )
