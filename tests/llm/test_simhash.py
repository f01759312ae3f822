"""Tests for SimHash near-duplicate grouping, checked against an all-pairs reference."""

import random
import re

import pytest
import xxhash

from sparkspread.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    simhash,
    generate_tile_pairs,
)
from tests.llm.corpus import create_corpus_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, values

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(vertices, edges) -> set[frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_near_duplicate_groups(fingerprints, radius: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows():
    originals = [generate_text(seed, 900) for seed in range(12)]
    near_duplicates = [
        f"{text.upper() if n % 9 == 0 else text} {generate_text(n, n % 4)}"
        for n, text in enumerate(originals * 5)
    ]
    return [
        *enumerate(near_duplicates[::-1] + originals, -20),
        *edge_case_documents(100),
    ]


def test_fingerprints_and_groups_match_reference(spark, rows, either_join):
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_by_fingerprint = {
        fingerprint: group
        for group in reference_near_duplicate_groups(set(fingerprints), 2)
        for fingerprint in group
    }
    assert any(len(group) > 2 for group in group_by_fingerprint.values())

    def get_min_doc_id(fingerprint: int) -> int | None:
        member_ids = (
            doc_id
            for (doc_id, _), doc_fingerprint in zip(rows, fingerprints)
            if doc_fingerprint in group_by_fingerprint[fingerprint]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    actual = values(
        find_near_duplicate_groups(create_corpus_df(spark, "documents", rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        [
            (doc_id, fingerprint, get_min_doc_id(fingerprint))
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
        ],
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 64), (2, 4), (2, 1024), (5, 16)])
def test_tiling_preserves_connectivity_of_chains_and_dense_clusters(
    spark, radius, tile_size
):
    rng, fingerprints = random.Random(1), {
        0,
        3,
        7,
        UINT64_MASK,
        UINT64_MASK - 1,
        1 << 63,
    }
    for _ in range(25):
        fingerprints.add(value := rng.getrandbits(64))
        for _ in range(12):
            fingerprints.add(
                value := value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(1, radius + 1))
                )
            )
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), 2)) for _ in range(150)
    }
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    assert reference_connected_components(
        signed,
        values(
            find_near_duplicate_edges(fingerprints_df, len(signed), radius, tile_size)
        ),
    ) == reference_near_duplicate_groups(signed, radius)


def test_tiles_are_paired_only_within_same_bucket_and_radius(spark):
    rows = [(0, 30, 1), (0, 30, 2), (0, 32, 3), (0, 33, 4), (1, 30, 5)]
    tiles = spark.createDataFrame(rows, "shelf int, ones int, tile int")
    self_pairs = [(tile, tile) for tile in range(1, 6)]
    assert values(generate_tile_pairs(tiles, radius=2)) == sorted(
        [*self_pairs, (1, 2), (1, 3), (2, 3), (3, 4)]
    )


def test_simhash_sets_tied_bits_to_zero_and_lowercases_only_ascii():
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in ("a b É", "b É d")
    )
    assert (
        simhash("A\x0bb  É\r\nd".encode(), 3) & UINT64_MASK == first_hash & second_hash
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_row = (2, generate_text(1, 50), "en")
    rows = [
        duplicate_row,
        duplicate_row,
        (7, generate_text(1, 50)),
        (None, generate_text(1, 50)),
        (4, ""),
        (3, None),
        (None, "lone"),
        (None, "LONE"),
    ]
    docs = create_corpus_df(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "lang", "first") == [
        (None, None, "extra"),
        (2, "en", "extra"),
        (3, None, "extra"),
    ]


def test_empty_corpus_produces_no_groups(spark):
    assert (
        find_near_duplicate_groups(create_corpus_df(spark, "documents")).collect() == []
    )
