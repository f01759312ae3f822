"""Tests for cross-entropy difference scoring, checked against two pure-Python bigram models."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from sparkspread.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import create_corpus_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, values


def brute_force_cross_entropy(
    docs: list[tuple], target: list[tuple], min_count: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"\w+|[^\w\s]+", text or "")

    vocabulary = set()
    for token_counts in (
        Counter(token for _, text in corpus for token in tokenize(text))
        for corpus in (target, docs)
    ):
        vocabulary |= {
            token for token, count in token_counts.items() if count >= min_count
        }

    def extract_bigrams(text: str | None) -> list[tuple]:
        tokens = (token if token in vocabulary else "<unk>" for token in tokenize(text))
        return list(pairwise(["<end>", *tokens, "<end>"]))

    def compute_losses(corpus: list[tuple], n_held_out: int) -> list[float]:
        bigram_counts = Counter(
            bigram for _, text in corpus for bigram in extract_bigrams(text)
        )
        unigram_counts = Counter(token for _, token in bigram_counts.elements())
        n_tokens = unigram_counts.total()

        def compute_token_loss(context: str, token: str) -> float:
            unigram_prob = (unigram_counts[token] - n_held_out + 1) / (
                n_tokens - n_held_out + len(vocabulary) + 2
            )
            context_count = unigram_counts[context] - n_held_out
            return -math.log2(
                (
                    unigram_prob
                    + (
                        (bigram_counts[context, token] - n_held_out) / context_count
                        if context_count
                        else unigram_prob
                    )
                )
                / 2
            )

        return [
            math.fsum(compute_token_loss(*bigram) for bigram in extract_bigrams(text))
            / len(extract_bigrams(text))
            for _, text in docs
        ]

    return [
        (
            doc_id,
            len(extract_bigrams(text)),
            target_loss,
            background_loss,
            target_loss - background_loss,
        )
        for (doc_id, text), target_loss, background_loss in zip(
            docs,
            compute_losses(target, n_held_out=0),
            compute_losses(docs, n_held_out=1),
        )
    ]


@pytest.mark.parametrize(
    ("chunk_bytes", "min_count", "n_target"),
    [(1 << 23, 2, 30), (9_000, 2, 30), (9_000, 12, 30), (10**5, 10**4, 0)],
)
def test_losses_match_brute_force_for_any_chunk_size(
    spark, chunk_bytes, min_count, n_target
):
    docs = [
        *((doc_id, generate_text(doc_id, doc_id % 80)) for doc_id in range(150)),
        *edge_case_documents(200),
    ]
    target = [(None, None), (1, "elsewhere elsewhere"), *docs[20:]][:n_target]
    input_dfs = (create_corpus_df(spark, "documents", rows) for rows in (docs, target))
    scores_df = cross_entropy_difference(*input_dfs, min_count, chunk_bytes)
    assert_same_rows(
        values(scores_df), brute_force_cross_entropy(docs, target, min_count)
    )


def test_vocabulary_includes_word_seen_twice_among_millions_of_tokens(spark):
    docs = [(1, "twice"), (2, "twice"), (3, "once"), *[(4, "filler " * 100_000)] * 21]
    scores_df = cross_entropy_difference(
        create_corpus_df(spark, "documents", docs), create_corpus_df(spark, "documents")
    )
    losses = values(scores_df, "doc_id", "target_loss", "background_loss")
    # An empty target corpus gives a uniform model over four tokens: the two repeated words, <unk> and <end>.
    assert [loss for _, loss, _ in losses] == pytest.approx([2] * len(docs))
    assert losses[0][2] < losses[2][2]


def test_scores_null_and_blank_texts(spark):
    docs = [(1, None), (None, " ")]
    target = [(2, "a a b")]
    scores_df = cross_entropy_difference(
        create_corpus_df(spark, "documents", docs),
        create_corpus_df(spark, "documents", target),
    )
    assert_same_rows(values(scores_df), brute_force_cross_entropy(docs, target, 2))


def test_unseen_in_domain_texts_score_lowest(spark):
    docs = [
        (
            seed,
            (
                generate_text(seed, 200)
                if seed % 2
                else " | ".join(generate_text(seed, 200).split())
            ),
        )
        for seed in range(60)
    ]
    target = [(seed, generate_text(seed, 200)) for seed in range(100, 160)]
    scores_df = cross_entropy_difference(
        create_corpus_df(spark, "documents", docs),
        create_corpus_df(spark, "documents", target),
    )
    assert [doc_id % 2 for _, doc_id in values(scores_df, "score", "doc_id")] == [
        1
    ] * 30 + [0] * 30


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(
            create_corpus_df(spark, "documents"),
            create_corpus_df(spark, "documents", [(1, "a a")]),
        ).collect()
        == []
    )
