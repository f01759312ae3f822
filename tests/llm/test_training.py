"""Tests for held-out fold assignment and size-limited sampling of training examples."""

import zlib

from sparkspread.llm.training import Fold, sample_labelled_examples
from tests.llm.corpus import create_corpus_df
from tests.support import values


def test_fold_assignment_uses_crc32_of_id_string(spark):
    ids = [-7, 0, 1, 2, 3, 4, 5, 2**62]
    docs = create_corpus_df(spark, "documents", [(doc_id,) for doc_id in [None, *ids]])
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in ids]
    assert values(docs.select("doc_id", Fold(3, 1).holds())) == [
        (None, False),
        *expected,
    ]


def test_sample_respects_row_and_byte_limits_without_truncation_for_any_partitioning(
    spark,
):
    docs = create_corpus_df(
        spark,
        "documents",
        [(n, f"{n:03}" * (400 if n % 9 else 9_000)) for n in range(99)],
    )
    labels = create_corpus_df(
        spark, "labels", [(doc_id, doc_id % 2) for doc_id in range(500)]
    )
    assert (
        len(
            sample_labelled_examples(
                docs, labels, "quality", max_rows=40, max_bytes=10**6
            )
        )
        == 40
    )
    sample = sample_labelled_examples(
        docs, labels, "quality", max_rows=40, max_bytes=12_000
    )
    assert [len(text) for text, _ in sample] == [1_200] * 10
    assert all(int(text[:3]) % 2 == label for text, label in sample)
    assert sample == sample_labelled_examples(
        docs.repartition(7), labels.coalesce(1), "quality", 40, 12_000
    )


def test_sample_excludes_invalid_rows_and_removes_duplicates(spark):
    docs = create_corpus_df(
        spark,
        "documents",
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    labels = create_corpus_df(
        spark, "labels", [(1, 0), (1, 1), (2, 1), (3, None), (4, 7), (None, 1)]
    )
    assert sample_labelled_examples(docs, labels, "quality", 10, 100) == [(b"a", 1)]
