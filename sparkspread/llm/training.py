"""Shared classifier utilities: a deterministic holdout fold and size-limited sampling of labelled examples."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.sinks.scratch import Checkpoint

Example = tuple[bytes, int]


@dataclass(frozen=True)
class Fold:
    """A hash-based fold of the documents where `crc32(string(doc_id)) % modulus == remainder`."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether a row's doc_id is in the fold; false for null."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> list[Example]:
    """Sample up to `max_rows` full texts with their 0/1 labels, totalling at most `max_bytes`.

    Documents are sampled in doc_id hash order, so the sample does not depend on partitioning.
    Null texts, null ids and labels other than 0 or 1 are dropped. Rows are deduplicated by
    doc_id, keeping the maximum label and text.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    candidates = Checkpoint(
        docs.select("doc_id", F.col("text").cast("binary"))
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    excluded_ids, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(
        candidates.rows.select("draw", "doc_id", F.length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_ids.append((doc_id,))
    excluded = docs.sparkSession.createDataFrame(
        excluded_ids, candidates.rows.select("doc_id").schema
    )
    selected = (
        candidates.rows.join(F.broadcast(excluded), "doc_id", "left_anti")
        if excluded_ids
        else candidates.rows
    )
    sample = sorted(selected.select("draw", "text", "label").collect())
    candidates.discard()
    return [(bytes(row.text), row.label) for row in sample]


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))
