"""Tests for winnowing-based decontamination, checked against a brute-force sliding-window search."""

import random
import re

import pytest

from sparkspread.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_overlap_spans,
    winnow_fingerprints,
)
from sparkspread.llm.tables import read_corpus_table
from tests.llm.corpus import (
    create_corpus_df,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, values


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(
    docs: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                0 < len(matched_positions) >= len(words) / 20,
            )
        )
    return results


def numbered(first: int, end: int) -> str:
    return " ".join(f"w{index}" for index in range(first, end))


@pytest.mark.parametrize("window", [13, 3])
def test_finds_all_overlaps_for_items_of_any_length(spark, either_join, window):
    rng = random.Random(window)
    # A tiny vocabulary produces many duplicate k-grams, and therefore hash ties.
    repetitive_texts = [
        " ".join(
            rng.choices(["a", "B", "É", "é-1"], [6, 3, 1, 1], k=rng.randint(9, 40))
        )
        for _ in range(70)
    ]
    texts = [
        *(generate_text(length, length) for length in range(1, 30)),
        *repetitive_texts[:30],
        "z " * 20,
        None,
        "",
        "?!",
    ]
    items = [
        *enumerate(texts),
        (5, generate_text(99, 15)),
        (77, texts[20]),
        (20, texts[20]),
        (None, generate_text(98, 14)),
    ]
    overlapping_texts = [
        f"{generate_text(n, n % 9)}\n{text.replace(' ', '_')[n % 3 :]}"
        for n, (_, text) in enumerate(items)
        if text
    ]
    docs = [
        *enumerate([*overlapping_texts, *repetitive_texts[25:], "z " * 12, "Z " * 99]),
        *edge_case_documents(900),
    ]
    contamination_df = measure_contamination(
        create_corpus_df(spark, "documents", docs),
        create_corpus_df(spark, "benchmark", items),
        window,
    )
    assert_same_rows(
        values(contamination_df.drop("text_hash")),
        brute_force_overlap(docs, items, window),
    )


def test_extends_matches_to_full_spans_and_ignores_twelve_word_overlap(spark):
    benchmark_df = create_corpus_df(
        spark,
        "benchmark",
        [(1, numbered(0, 40)), (2, numbered(30, 50)), (3, numbered(100, 130))],
    )
    text = f"x {numbered(5, 50)} y {numbered(100, 112)} y {numbered(110, 123)}"
    spans_df = find_overlap_spans(
        create_corpus_df(spark, "documents", [(9, text)]), benchmark_df
    )
    assert values(spans_df, "first_word", "span_words", "item_ids") == [
        (1, 45, [1, 2]),
        (60, 13, [3]),
    ]


def test_winnowing_selects_one_fifth_of_k_grams_without_python_udfs(spark):
    fingerprints_df = winnow_fingerprints(
        create_corpus_df(spark, "documents", [(1, numbered(0, 5_000))]), [13]
    )
    positions = sorted(
        {position for (position,) in values(fingerprints_df, "position")}
    )
    assert len(positions) == pytest.approx(1_000, rel=0.15)
    # A 13-word window contains ten 4-grams, at least one of which must be selected.
    assert (
        max(
            next_pos - prev_pos
            for prev_pos, next_pos in zip([-1, *positions], [*positions, 4_997])
        )
        <= 10
    )
    assert not re.search(
        "Python|Pandas|MapInArrow",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_span_search_scans_documents_once_and_drops_text_before_joins(
    spark, either_join, tmp_path
):
    folder = write_corpus(
        tmp_path, documents=[(1, numbered(0, 99))], benchmark=[(7, numbered(40, 60))]
    )
    spans_df = find_overlap_spans(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    assert [
        (row.n_words, row.first_word, row.span_words) for row in spans_df.collect()
    ] == [(99, 40, 20)]
    plan = spans_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[doc_id#", plan)) == 1
    # The text column appears only below all joins in the plan, where it is tokenized.
    assert plan.rindex("Join ") < plan.index("text#")


def test_fully_overlapping_long_document_yields_single_span(spark):
    docs_df = create_corpus_df(spark, "documents", [(1, f"{numbered(0, 20)} " * 5_000)])
    spans_df = find_overlap_spans(
        docs_df, create_corpus_df(spark, "benchmark", [(7, numbered(0, 20))])
    )
    assert values(spans_df, "first_word", "span_words", "item_ids") == [
        (0, 100_000, [7])
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, numbered(0, 260)),
        (2, numbered(0, 261)),
        (None, numbered(0, 13)),
        (None, ""),
    ]
    docs_df = create_corpus_df(spark, "documents", rows)
    clean_df = drop_contaminated(
        docs_df, create_corpus_df(spark, "benchmark", [(1, numbered(0, 13))])
    )
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [(None, ""), (2, numbered(0, 261))]


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = create_corpus_df(spark, "documents", [(1, "a b")])
    benchmark_df = create_corpus_df(spark, "benchmark", [(1, "a b")])
    assert values(
        measure_contamination(docs_df, benchmark_df.limit(0)).drop("text_hash")
    ) == [(1, 2, 0, [], False)]
    assert measure_contamination(docs_df.limit(0), benchmark_df).collect() == []
