"""Tests for the corpus queries, run against the sample tables."""

import html
import re
import zlib

import duckdb
import numpy as np
import pytest

from sparkspread.llm import queries, recipe
from sparkspread.llm.tables import SCHEMAS
from tests.llm.corpus import create_corpus_df, write_corpus
from tests.support import assert_same_rows, records, read_table_rows, values

ALL_QUERIES = (
    "quality_scores toxicity_scores page_main_texts source_mix benchmark_overlap simhash_groups cross_entropy_scores "
    "document_licenses best_inner_products archived_pages"
).split()


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "best_inner_products", "archived_pages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = connection.sql(queries.read_sql_definition(name)).to_arrow_table()
    result = getattr(queries, name)(spark, data_dir)
    assert result.dtypes == spark.createDataFrame(expected).dtypes
    assert_same_rows(
        values(result), [tuple(row.values()) for row in expected.to_pylist()]
    )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, sample_dir, query, label, modulus, remainder
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
    }
    scored = records(query(spark, sample_dir("sf0.1")))
    assert all(
        row["held_out"]
        == (zlib.crc32(str(row["doc_id"]).encode()) % modulus == remainder)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    held_out = [row for row in scored if row["held_out"]]
    predictions_by_class = [
        [
            row["predicted"]
            for row in held_out
            if true_labels.get(row["doc_id"]) == class_id
        ]
        for class_id in (0, 1)
    ]
    recalls = [
        predictions.count(class_id) / len(predictions)
        for class_id, predictions in enumerate(predictions_by_class)
    ]
    assert min(recalls) > 0.85 and max(recalls) > 0.99


@pytest.mark.parametrize(
    ("score", "fit", "fold"),
    [
        (recipe.quality_score, "fit_quality_network", recipe.QUALITY_HELD_OUT),
        (recipe.toxicity_score, "fit_toxicity_model", recipe.TOXICITY_HELD_OUT),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, monkeypatch, score, fit, fold
):
    labels = create_corpus_df(spark, "labels", [(n, 1, 1) for n in range(60)])
    captured_labels = []
    original_fit = getattr(recipe, fit)
    monkeypatch.setattr(
        recipe,
        fit,
        lambda docs, train_labels: captured_labels.append(train_labels)
        or original_fit(docs, train_labels),
    )
    score(create_corpus_df(spark, "documents"), labels)
    expected = [
        (n,)
        for n in range(60)
        if zlib.crc32(str(n).encode()) % fold.modulus != fold.remainder
    ]
    assert values(captured_labels[0], "doc_id") == expected


def test_main_text_of_sample_pages_matches_article_element(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "<p>|<h1>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(sample_dir("sf0.1"), "pages")
    }
    actual = records(queries.page_main_texts(spark, sample_dir("sf0.1")))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual) and any(
        row["template_chars"] for row in actual
    )


def test_held_out_low_quality_documents_have_higher_cross_entropy_scores(
    spark, sample_dir
):
    scores = dict(
        values(
            queries.cross_entropy_scores(spark, sample_dir("sf0.1")), "doc_id", "score"
        )
    )
    labels = [
        row
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    ]
    low_quality_scores, high_quality_scores = (
        np.array(
            [scores[row["doc_id"]] for row in labels if row["quality"] == class_id]
        )
        for class_id in (0, 1)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() > 0.9


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_empty_tables_produce_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_corpus(tmp_path)).collect() == []
