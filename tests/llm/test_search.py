"""Tests for top-k inner product search, checked against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkspread.llm import search
from sparkspread.llm.search import quantize_vector, top_inner_products
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_corpus_df
from tests.support import values


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    def score_pair(query_id: int, vec_id: int) -> int:
        return max(
            -(2**63),
            min(
                sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])),
                2**63 - 1,
            ),
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id in sorted(query_ids)
        for rank, (negated_score, vec_id) in enumerate(
            sorted((-score_pair(query_id, v), v) for v in vectors if v != query_id)[:k],
            1,
        )
    ]


def run_search(spark, rows, query_filter: str, **options) -> list[tuple]:
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    vectors = vectors.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    queries = vectors.filter(query_filter).withColumnRenamed("vec_id", "query_id")
    return values(top_inner_products(vectors, queries, **options))


def skewed_vectors(count: int) -> np.ndarray:
    """Generate vectors with widely varying norms and most of their variance along a few randomly rotated axes."""
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    directions = rng.normal(size=(count, 16)) * 0.7 ** np.arange(16) @ rotation
    return (directions * rng.lognormal(5, 0.5, (count, 1))).astype(int)


@pytest.mark.parametrize("block_size", [40, 16_384])
def test_matches_brute_force_with_tied_scores(spark, block_size):
    rows = skewed_vectors(600)
    rows[::3] = rows[0]
    vectors = dict(enumerate(rows.tolist(), -50))
    actual = run_search(
        spark, list(vectors.items()), "vec_id % 5 = 0", block_size=block_size
    )
    assert actual == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 10
    )


@pytest.mark.parametrize("k", [2, 10])
def test_handles_edge_case_vectors(spark, k):
    valid_vectors = {
        1: [],
        2: [0, 0],
        3: [-4],
        4: [3, 1, 7],
        5: [2**40, 1],
        6: [2**40, 2],
        7: [2**55 + 1, 0],
        8: [2**55, 0],
    }
    rows = [
        *valid_vectors.items(),
        (4, [3, 1, 7]),
        (4, [1]),
        (9, None),
        (10, [1, None]),
        (None, [5, 5]),
    ]
    assert run_search(spark, rows, "true", k=k, block_size=3) == brute_force_top_k(
        valid_vectors, list(valid_vectors), k
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [2])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, "vec_id = 0") == []


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rows = skewed_vectors(8_000)
    scored_counts = []
    original_exact_scores = search._exact_scores
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda candidates, *args: scored_counts.append(len(candidates))
        or original_exact_scores(candidates, *args),
    )
    block = pa.table(
        {
            "vec_id": range(len(rows)),
            "vector": rows.tolist(),
            "length": np.linalg.norm(rows, axis=1),
        }
    )
    queries = (
        block[:50]
        .rename_columns({"vec_id": "query_id"})
        .append_column("floor", [[-math.inf] * 50])
    )
    results = search._BlockSearch(
        np.linalg.svd(rows.T @ rows)[0], leading=4, k=10
    ).search(queries, block)
    assert len(results) == 500 and sum(scored_counts) < 0.05 * 50 * len(rows)


def test_quantization_floors_components_in_double_precision(spark):
    rows = [
        (1, [0.1, -0.1, -0.0, 3e38]),
        (2, [math.nan, math.inf, -math.inf, None]),
        (3, None),
    ]
    actual = values(
        create_corpus_df(spark, "embeddings", rows).select(
            "vec_id", quantize_vector("embedding", 1024)
        )
    )
    assert actual == [(1, [102, -103, 0, 2**63 - 1]), (2, [None] * 4), (3, None)]
