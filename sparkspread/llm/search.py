"""Exact top-k maximum inner product search over vectors sorted by norm (Li et al., SIGMOD 2017).

Vectors are partitioned into blocks by descending norm (`length`), and queries into groups. Searching
the first block gives each query a threshold (`floor`), its k-th best score so far, and blocks whose
norms are too small to reach it are pruned. Within a block, vectors are rotated into the SVD basis so
that the leading coordinates account for most of an inner product. By Cauchy-Schwarz, that partial
sum plus the product of the two residual norms is an upper bound on the score. Only vectors whose
bound meets the threshold are scored, using exact integer arithmetic.

Rows with a null id, a null vector or a null element are dropped. Rows are deduplicated by id, keeping
the greatest vector. Vectors with fewer dimensions are zero-padded, so an empty vector scores 0.
Scores are clamped to the int64 range. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.llm.joins import get_shuffle_partitions
from sparkspread.sinks.scratch import Checkpoint

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_SVD_ENERGY_THRESHOLD = 0.8
# Bounds are widened by this fraction of the maximum possible score, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_MAX_NORM_STEPS = 256
_INITIAL_SCAN_SIZE = 128
_QUERY_BATCH_SIZE = 256


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each element to floor(scale * x), clamped to int64. Null or non-finite elements become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 16_384
) -> DataFrame:
    """Return up to k top matches per query as query_id, rank (1-based), vec_id and score.

    `vectors` has vec_id and `queries` has query_id, each with an integer `vector` column. Self-matches
    (vec_id equal to query_id) are excluded, and ties go to the smaller vec_id. Each task holds about
    `block_size` vectors and as many queries in memory at a time.
    """
    valid_vectors = Checkpoint(_clean_vectors(vectors, "vec_id"))
    valid_queries = Checkpoint(_clean_vectors(queries, "query_id"))
    if not valid_vectors.count or not valid_queries.count:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)
    partitioned = valid_vectors.rows.repartitionByRange(
        math.ceil(valid_vectors.count / block_size), F.desc("length"), "vec_id"
    )
    blocks = Checkpoint(partitioned.withColumn("block", F.spark_partition_id())).rows
    valid_vectors.discard()
    search = _BlockSearch(*_compute_singular_vectors(blocks), k)
    n_groups = math.ceil(valid_queries.count / block_size)

    initial_probes = valid_queries.rows.withColumns(
        {"floor": F.lit(-math.inf), "block": F.lit(0)}
    )
    initial_matches = Checkpoint(
        search.run(initial_probes, blocks.filter("block = 0"), n_groups)
    ).rows
    thresholds = initial_matches.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor")
    )
    probes = (
        valid_queries.rows.join(thresholds, "query_id", "left")
        .fillna({"floor": -math.inf})
        .withColumn("last_block", _last_candidate_block(blocks))
        .filter("last_block > 0")
        .withColumn("block", F.explode(F.sequence(F.lit(1), "last_block")))
    )
    return _rank_top_k(
        initial_matches.unionByName(
            search.run(probes, blocks.filter("block > 0"), n_groups)
        ),
        k,
    )


def _clean_vectors(rows: DataFrame, key: str) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.select(F.col(key).cast("long"), F.col("vector").cast("array<long>"))
        .filter(F.isnotnull(key) & F.forall("vector", F.isnotnull))
        .groupBy(key)
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.sqrt(squared_norm))
    )


def _compute_singular_vectors(blocks: DataFrame) -> tuple[np.ndarray, int]:
    """Return the right singular vectors of all rows, as columns, and the number of leading components.

    Uses the Gram matrix, aggregated from per-task partial sums, whose size depends only on the dimension.
    """
    dim = max(blocks.agg(F.max(F.size("vector"))).first()[0], 1)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_grams = blocks.select("vector").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    gram_entries = (
        partial_grams.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    singular_vectors, energy, _ = np.linalg.svd(
        gram_entries["total"].to_numpy().reshape(dim, dim)
    )
    return (
        singular_vectors,
        int(np.searchsorted(energy.cumsum(), _SVD_ENERGY_THRESHOLD * energy.sum())) + 1,
    )


def _last_candidate_block(blocks: DataFrame) -> Column:
    """Return the last block whose norms could meet a query's threshold, checking at most _MAX_NORM_STEPS block ranges."""
    blocks_per_step = blocks.agg(F.max("block")).first()[0] // _MAX_NORM_STEPS + 1
    steps = (
        blocks.groupBy(F.floor(F.col("block") / blocks_per_step))
        .agg(F.max("length"), F.max("block"))
        .collect()
    )
    norm_bound = F.col("length") * (1 + _BOUND_TOLERANCE)
    return F.array_max(
        F.array(
            *(
                F.when(norm_bound * max_norm >= F.col("floor"), last_block)
                for _, max_norm, last_block in steps
            )
        )
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _BlockSearch:
    directions: np.ndarray
    leading: int
    k: int

    def run(self, probes: DataFrame, blocks: DataFrame, n_groups: int) -> DataFrame:
        """Return the top k matches that meet the query's threshold for each (query, block) pair in `probes`."""
        query_group = F.pmod(F.hash("query_id"), F.lit(n_groups)).alias("group")
        all_groups = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group")
        inputs = (
            probes.select(
                query_group, "block", "query_id", "vector", "length", "floor"
            ),
            blocks.select(all_groups, "block", "vec_id", "vector", "length"),
        )
        # Use a fixed partition count, since even small inputs can be compute-heavy here.
        n_partitions = get_shuffle_partitions(blocks.sparkSession)
        left, right = (
            df.repartition(n_partitions, "group", "block").groupBy("group", "block")
            for df in inputs
        )
        return left.cogroup(right).applyInArrow(
            lambda queries, block: self.search(queries, block), _MATCH_SCHEMA
        )

    def search(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Scan a block by descending norm in slices that double in size, raising each query's threshold as matches improve."""
        block = block.sort_by([("length", "descending"), ("vec_id", "ascending")])
        query_ids, query_vectors, query_norms, query_sketches = self._unpack(
            queries, "query_id"
        )
        ids, vectors, norms, sketches = self._unpack(block, "vec_id")
        thresholds = queries["floor"].to_numpy().copy()
        top_k = [np.empty((0, 3), np.int64)] * len(queries)
        start, end = 0, _INITIAL_SCAN_SIZE
        while start < len(ids):
            max_scores = query_norms * norms[start]
            active_queries = np.flatnonzero(
                max_scores * (1 + _BOUND_TOLERANCE) >= thresholds
            )
            for batch in np.array_split(
                active_queries, len(active_queries) // _QUERY_BATCH_SIZE + 1
            ):
                for query, bounds in zip(
                    batch, query_sketches[batch] @ sketches[start:end].T
                ):
                    candidates = start + np.flatnonzero(
                        bounds
                        >= thresholds[query] - _BOUND_TOLERANCE * max_scores[query]
                    )
                    candidates = candidates[ids[candidates] != query_ids[query]]
                    scores = _exact_scores(
                        vectors[candidates], query_vectors[query], max_scores[query]
                    )
                    hits = np.column_stack(
                        [
                            np.full(len(candidates), query_ids[query]),
                            ids[candidates],
                            scores,
                        ]
                    )
                    hits = np.concatenate(
                        [top_k[query], hits[scores >= thresholds[query]]]
                    )
                    top_k[query] = hits[np.lexsort((hits[:, 1], ~hits[:, 2]))[: self.k]]
                    if len(hits) >= self.k:
                        thresholds[query] = top_k[query][-1, 2]
            start, end = end, 2 * end
        matches = np.concatenate([np.empty((0, 3), np.int64), *top_k])
        return pa.table(list(matches.T), ["query_id", "vec_id", "score"])

    def _unpack(self, table: pa.Table, key: str) -> tuple[np.ndarray, ...]:
        """Return ids, vectors, norms and sketches. A sketch is the leading coordinates followed by the residual norm."""
        vectors = _to_matrix(table["vector"].combine_chunks(), len(self.directions))
        leading, residual = np.hsplit(vectors @ self.directions, [self.leading])
        sketches = np.column_stack([leading, np.linalg.norm(residual, axis=1)])
        return table[key].to_numpy(), vectors, table["length"].to_numpy(), sketches


def _exact_scores(rows: np.ndarray, query: np.ndarray, ceiling: float) -> np.ndarray:
    limits = np.iinfo(np.int64)
    if ceiling < limits.max / 2:
        return rows @ query
    return np.clip(
        rows.astype(object) @ query.astype(object), limits.min, limits.max
    ).astype(np.int64)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim`. Extra query dimensions would only multiply zeros."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]
