"""Detect near-duplicate documents by exact, tiled comparison of SimHash fingerprints.

Fingerprints are counted and deduplicated first, so any number of copies is compared only once. The
distinct fingerprints are split into tiles that each have a single popcount. The popcount difference
is a lower bound on Hamming distance, so tile pairs whose popcounts differ by more than the radius
are pruned, and the rest are compared using XOR and popcount.

That alone would still be quadratic in corpus size. However, when the 64 bits are split into radius + 1
bands, any two fingerprints within the radius match on at least one band. Tiles are therefore bucketed
by band value (the `shelf` column) and compared only within a bucket, with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.joins import (
    DOCUMENT_KEY,
    select_keyed_texts,
    salted_join,
    exclude_documents,
)
from sparkspread.llm.text import map_texts
from sparkspread.operators.graphs import connected_components, find_min_connected_ids
from sparkspread.sinks.scratch import Checkpoint

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_TILES_PER_BUCKET = 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Return doc_id, text_hash, `fingerprint`, `component_id` and `is_first` for each input row.

    A group is a connected component of fingerprints linked at Hamming distance `radius` or less. Its
    representative (`is_first`) has the smallest doc_id, which is the component_id; null ids sort last,
    and ties are broken by text_hash. Null texts and texts with no words get fingerprint zero, which is
    matched like any other. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprint = map_texts(
        partial(simhash, shingle_words=shingle_words), "text", pa.int64()
    )
    fingerprints = Checkpoint(
        select_keyed_texts(docs).select(*DOCUMENT_KEY, fingerprint.alias("fingerprint"))
    ).rows
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY)
    distinct = Checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min(sort_key).alias("first")
        )
    )

    edges = Checkpoint(
        find_near_duplicate_edges(distinct.rows, distinct.count, radius, tile_size)
    )
    components = connected_components(edges.rows.withColumn("network", F.lit(0)))
    members = distinct.rows.join(
        components.selectExpr("vertex AS fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = Checkpoint(
        members.groupBy("component").agg(
            F.count("*").alias("n_rows"), F.min("first").alias("first")
        )
    )
    members = members.selectExpr("fingerprint", "component", "n_rows AS copies")
    with_representative = salted_join(
        members, representatives.rows, "component", ["fingerprint"]
    )
    fingerprint_lookup = Checkpoint(
        with_representative.selectExpr("fingerprint", "copies AS n_rows", "first")
    )
    for checkpoint in (distinct, edges, representatives):
        checkpoint.discard()
    return salted_join(
        fingerprints, fingerprint_lookup.rows, "fingerprint", DOCUMENT_KEY
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, for the representative document of each near-duplicate group."""
    groups = Checkpoint(find_near_duplicate_groups(docs, shingle_words, radius)).rows
    representatives = exclude_documents(docs, groups.filter("NOT is_first"))
    duplicate_keys = (
        groups.filter("is_first").groupBy(*DOCUMENT_KEY).count().filter("count > 1")
    )
    return (
        representatives
        if duplicate_keys.isEmpty()
        else representatives.dropDuplicates(["doc_id", "text"])
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than `shingle_words` words form one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, tile_size: int
) -> DataFrame:
    """Return (source, target) edges over distinct fingerprints, with the same connectivity as all pairs within `radius`."""
    tiles = Checkpoint(
        _build_tiles(fingerprints, n_fingerprints, radius, tile_size)
    ).rows
    pairs = generate_tile_pairs(tiles, radius)
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.selectExpr(f"tile AS {side}_tile", f"fingerprints AS {side}"),
            f"{side}_tile",
        )
    return pairs.select("left", "right").mapInArrow(
        partial(_compare_tile_pairs, radius=radius), "source long, target long"
    )


def generate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair tiles in the same bucket whose popcounts (`ones`) differ by at most `radius`, including self-pairs."""
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius))
    left = tiles.select(
        "shelf",
        F.col("tile").alias("left_tile"),
        F.col("ones").alias("fewer"),
        candidate_popcounts.alias("ones"),
    )
    right = tiles.selectExpr("shelf", "ones", "tile AS right_tile")
    pairs = left.join(right, ["shelf", "ones"]).filter(
        "fewer < ones OR left_tile <= right_tile"
    )
    return pairs.select("left_tile", "right_tile")


def _build_tiles(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, tile_size: int
) -> DataFrame:
    """Group fingerprints with the same bucket and popcount into tiles of at most `tile_size`.

    Tiles are built from range-partitioned, sorted rows, so skewed buckets are split like any other.
    """
    buckets_per_band = max(
        1, math.ceil(n_fingerprints / (tile_size * _TILES_PER_BUCKET))
    )
    boundaries = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", low), 64 - high + low)
        for low, high in pairwise(boundaries)
    ]
    buckets = [
        F.pmod(F.xxhash64(bits), F.lit(buckets_per_band)) * len(bands) + band
        for band, bits in enumerate(bands)
    ]
    sort_columns = ["shelf", "ones", "fingerprint"]
    return (
        fingerprints.select("fingerprint", F.explode(F.array(*buckets)).alias("shelf"))
        .withColumn("ones", F.bit_count("fingerprint"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy("shelf", "ones", F.expr(f"place DIV {tile_size}").alias("run"))
        .agg(
            F.min("place").alias("tile"),
            F.collect_list("fingerprint").alias("fingerprints"),
        )
    )


def _compare_tile_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile pair, reducing its matches to at most one edge per source fingerprint within the task."""
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            hamming_distances = np.bitwise_count(
                (left[:, None] ^ right).view(np.uint64)
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(hamming_distances <= radius), len(right)
            )
            vertices, endpoints = np.unique(
                [left[left_indices], right[right_indices]], return_inverse=True
            )
            roots = vertices[
                find_min_connected_ids(len(vertices), endpoints.reshape(2, -1))
            ]
            if (is_non_root := vertices != roots).any():
                yield pa.record_batch(
                    {"source": vertices[is_non_root], "target": roots[is_non_root]}
                )
