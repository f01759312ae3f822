"""Schedule a data mix by assigning a source block to each slot of each output shard.

Each shard samples its per-source slot counts from a multinomial distribution over the remaining
quotas, so shards vary while the totals stay exact. A source's slots are numbered, and a keyed
permutation, rekeyed every epoch, maps each slot index to a block index. Blocks are therefore sampled
without replacement within an epoch, and no block list is ever shuffled or materialized.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SLOT_SCHEMA = (
    "shard long, position long, source_index long, epoch long, block long, n_words int"
)
# Source quotas are preallocated to runs of consecutive shards, so that tasks can sample runs independently.
_SHARDS_PER_RUN = 64
_FEISTEL_ROUNDS = 4


def schedule_slots(
    spark: SparkSession,
    source_sizes: Sequence[int],
    target_words: Sequence[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return slots that take exactly `target_words` from each source, in shards of about `shard_blocks` blocks."""
    schedule = _Schedule(
        np.array(source_sizes, np.int64),
        np.array(target_words, np.int64),
        block_words,
        shard_blocks,
        seed,
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_shard in batch["id"].to_pylist():
                yield from schedule.draw_run(first_shard)

    n_runs = math.ceil(schedule.n_shards / _SHARDS_PER_RUN)
    return spark.range(
        0, schedule.n_shards, _SHARDS_PER_RUN, max(n_runs, 1)
    ).mapInArrow(generate_slots, _SLOT_SCHEMA)


def permute_indexes(
    indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of [0, count) determined by its key.

    A Feistel network permutes the integers below a power of four, and cycle walking reapplies it
    to results that are out of range (Black and Rogaway, CT-RSA 2002).
    """
    values, counts, keys = (
        array.astype(np.uint64) for array in (indexes, counts, keys)
    )
    half_bits = ((np.frexp(counts.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = values[pending] >> bits
        low = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = _splitmix64(key)
            high, low = low, high ^ _splitmix64(low + key) & mask
        values[pending] = high << bits | low
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class _Schedule:
    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def n_shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.shard_blocks)

    def draw_run(self, first_shard: int) -> Iterator[pa.RecordBatch]:
        """Yield one batch of slots per shard in the run starting at `first_shard`."""
        end_shard = min(first_shard + _SHARDS_PER_RUN, self.n_shards)
        # Without random offsets, sources too small to appear in every run would all appear in the last one.
        offsets = np.random.default_rng(self.seed).integers(
            self.n_shards, size=len(self.sizes)
        )
        allocated, cumulative_quotas = (
            (self.quotas * shard + offsets) // self.n_shards
            for shard in (first_shard, end_shard)
        )
        for shard in range(first_shard, end_shard):
            rng = np.random.default_rng([self.seed, shard + 1])
            counts = _draw_counts(
                rng,
                cumulative_quotas - allocated,
                math.ceil((cumulative_quotas - allocated).sum() / (end_shard - shard)),
            )
            sources = np.repeat(np.arange(len(counts)), counts)
            slot_indexes = (
                np.arange(len(sources))
                + (allocated + counts - counts.cumsum())[sources]
            )
            allocated += counts
            placement = {
                "shard": np.full(len(sources), shard),
                "position": rng.permutation(len(sources)),
            }
            yield pa.record_batch(placement | self._fill(sources, slot_indexes))

    def _fill(
        self, sources: np.ndarray, slot_indexes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Assign a block to each slot. A source's partial block is not permuted and stays last in each epoch."""
        sizes = self.sizes[sources]
        epochs, ranks = np.divmod(slot_indexes, self._blocks_for(sizes))
        keys = _splitmix64(
            _splitmix64(sources.astype(np.uint64)) + np.uint64(self.seed)
        ) + epochs.astype(np.uint64)
        blocks = ranks.copy()
        is_full = ranks < sizes // self.block_words
        blocks[is_full] = permute_indexes(
            ranks[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        remaining_words = (
            np.minimum(sizes, self.wanted[sources] - epochs * sizes)
            - ranks * self.block_words
        )
        n_words = np.minimum(remaining_words, self.block_words).astype(np.int32)
        return {
            "source_index": sources,
            "epoch": epochs,
            "block": blocks,
            "n_words": n_words,
        }

    def _blocks_for(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)


def _draw_counts(
    rng: np.random.Generator, quotas: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample multinomial counts in proportion to `quotas`, resampling any slots that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, capacity / capacity.sum()), capacity
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
