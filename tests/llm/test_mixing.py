"""Tests for source mixing: word targets, slot scheduling and block contents."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkspread.llm import mixing
from sparkspread.llm.mix_schedule import permute_indexes, schedule_slots
from sparkspread.llm.mixing import compute_capped_targets, mix_sources
from tests.llm.corpus import create_corpus_df, edge_case_documents, generate_text
from tests.support import records, values

SOURCES = ["hot", "a", "hot", "B", "hot", "é", None, ""]
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 70), None, SOURCES[doc_id % 8])
    for doc_id in range(200)
]
SETTINGS = {
    "weights": (3, 1, 2),
    "total_share": 1.5,
    "max_epochs": 2,
    "block_words": 32,
    "blocks_per_shard": 4,
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def mix(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "_DOCUMENTS_PER_STRETCH", 7)
        return mix_sources(create_corpus_df(spark, "documents", ROWS), **SETTINGS)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert compute_capped_targets([10, 100, 1_000, 0], [3, 1, 2, 3], 1.5, 2) == [
        20,
        200,
        1_445,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [
        200,
        Fraction(250, 3),
        Fraction(500, 3),
    ]
    assert compute_capped_targets([10, 10], [1, 0], 1.5, 2) == [20, 0]


def test_each_source_meets_its_target_within_max_epochs(mix):
    usage_rows = records(mix.words_taken())
    assert sorted((row["doc_id"], row["size"]) for row in usage_rows) == [
        (row[0], len(tokenize(row[1]))) for row in ROWS
    ]
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in usage_rows)
    sorted_sources = ["", "B", "a", "hot", "é", None]
    sizes = [
        sum(row["size"] for row in usage_rows if row["source"] == source)
        for source in sorted_sources
    ]
    for source, size, target in zip(
        sorted_sources, sizes, compute_capped_targets(sizes, [3, 1, 2] * 2, 1.5, 2)
    ):
        source_rows = [row for row in usage_rows if row["source"] == source]
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row["taken"] for row in source_rows) == round(target)


def test_block_text_matches_spans_and_no_word_is_reused_within_an_epoch(mix):
    blocks = records(mix.blocks)
    usage_counts = Counter()
    for block in blocks:
        word_positions = [
            (span["doc_id"], span["first_word"] + offset)
            for span in block["spans"]
            for offset in range(span["n_words"])
        ]
        assert tokenize(block["text"]) == [
            tokenize(ROWS[doc_id][1])[word_index]
            for doc_id, word_index in word_positions
        ]
        assert len(word_positions) == block["n_words"] <= 32
        assert {ROWS[doc_id][3] for doc_id, _ in word_positions} == {block["source"]}
        usage_counts.update((block["epoch"], position) for position in word_positions)
    assert set(usage_counts.values()) == {1}
    assert (
        max(
            Counter(
                (block["source"], block["epoch"])
                for block in blocks
                if block["n_words"] < 32
            ).values()
        )
        == 1
    )
    assert len({(block["shard"], block["position"]) for block in blocks}) == len(blocks)


def test_each_shard_is_written_as_one_sorted_file(spark, tmp_path):
    mix_sources(
        create_corpus_df(spark, "documents", ROWS),
        **SETTINGS | {"blocks_per_shard": 150},
    ).write_shards(f"{tmp_path}/mix")
    shards = [
        pq.read_table(path)["position"].to_pylist()
        for path in tmp_path.glob("mix/shard=*/*.parquet")
    ]
    assert len(shards) == 3 and all(
        positions == list(range(len(positions))) for positions in shards
    )


def test_slots_use_shuffled_hash_join_instead_of_broadcast(mix):
    assert (
        "ShuffledHashJoin [source_index"
        in mix.blocks.select("*")._jdf.queryExecution().executedPlan().toString()
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs = create_corpus_df(spark, "documents", ROWS)
    baseline, repartitioned, reseeded = (
        values(mix_sources(df, **SETTINGS, seed=seed).blocks.drop("spans"))
        for df, seed in ((docs, 0), (docs.repartition(11), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_schedule_has_exact_totals_and_multinomial_variance_across_shards(spark):
    slots = schedule_slots(
        spark,
        [10**6] * 3,
        [150_000, 50_000, 100_000],
        block_words=10,
        shard_blocks=100,
        seed=0,
    )
    shards, sources, blocks = np.array(
        values(slots, "shard", "source_index", "block")
    ).T
    assert np.bincount(sources).tolist() == [15_000, 5_000, 10_000]
    assert np.ptp(np.bincount(shards)) <= 2
    assert np.bincount(shards[sources == 0]).var() == pytest.approx(
        100 * 0.5 * 0.5, rel=0.25
    )
    assert blocks[sources == 1].mean() == pytest.approx(50_000, rel=0.03)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 64, 1_000])
def test_indexes_are_permuted(count):
    permutations = [
        permute_indexes(
            np.arange(count), np.full(count, count), np.full(count, key)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 64 or permutations[0] != permutations[1]


def test_handles_edge_case_documents(spark):
    mix = mix_sources(
        create_corpus_df(spark, "documents", edge_case_documents(0)),
        {None: 1},
        total_share=2,
        max_epochs=2,
    )
    sizes = [(None, 30), (0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 60_000), (6, 40)]
    assert values(mix.words_taken(), "doc_id", "size", "taken") == [
        (*row, 2 * row[1]) for row in sizes
    ]
    assert (
        sum(len(tokenize(text)) for (text,) in values(mix.blocks, "text")) == 2 * 60_072
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a")]])
def test_corpus_without_words_produces_no_blocks(spark, rows):
    mix = mix_sources(create_corpus_df(spark, "documents", rows), **SETTINGS)
    assert mix.blocks.collect() == []
    assert values(mix.words_taken(), "target", "taken") == [(0.0, 0)] * len(rows)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 5)
    with pytest.raises(ValueError, match="at most 5 sources"):
        mix_sources(create_corpus_df(spark, "documents", ROWS), **SETTINGS)
