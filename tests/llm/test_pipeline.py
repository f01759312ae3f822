"""Tests for the corpus pipeline, using a synthetic corpus with injected data quality issues."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    INSULTS,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import values

BENCHMARK_PASSAGE = generate_text(7_777, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id + 10, 80) for doc_id in range(150)}
LOW_QUALITY_DOCS = {
    doc_id: "### ".join(generate_text(doc_id, 80).upper().split())
    for doc_id in range(200, 240)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} {INSULTS[doc_id % 3]}"
    for doc_id in range(300, 345)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[3], 401: CLEAN_DOCS[4].replace(" ", "\n", 2)}
CONTAMINATED_DOCS = {500: f"{generate_text(500, 80)} {BENCHMARK_PASSAGE}"}
DOCUMENTS = [
    (doc_id, text, "en", f"s{doc_id % 3}")
    for doc_id, text in (
        CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    ).items()
]
LABELS = [
    (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
    for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS
    if doc_id % 5
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=DOCUMENTS,
        labels=LABELS,
        benchmark=[(1, BENCHMARK_PASSAGE)],
    )


@pytest.mark.parametrize(
    ("stage", "planted"),
    list(
        zip(
            corpus_pipeline.STAGES,
            (LOW_QUALITY_DOCS, TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS),
        )
    ),
)
def test_stage_drops_only_targeted_documents_and_preserves_schema(
    spark, folder, stage, planted
):
    docs = create_corpus_df(
        spark, "documents", [*DOCUMENTS, *edge_case_documents(1_000)]
    )
    filtered_df = stage[1](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    retained_ids = [doc_id for (doc_id,) in values(filtered_df, "doc_id")]
    expected = [doc_id for doc_id, *_ in DOCUMENTS if doc_id not in planted]
    assert [doc_id for doc_id in retained_ids if doc_id in range(1_000)] == expected
    assert retained_ids.count(None) == 2 and 1_005 in retained_ids


def test_mix_contains_only_clean_documents(spark, folder):
    blocks = values(corpus_pipeline.run(spark, folder), "n_words", "text", "doc_ids")
    assert (
        sum(n_words for n_words, _, _ in blocks)
        == sum(len(text.split()) for _, text, _ in blocks)
        == 1.5 * 150 * 80
    )
    assert {doc_id for _, _, doc_ids in blocks for doc_id in doc_ids} <= set(CLEAN_DOCS)


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
