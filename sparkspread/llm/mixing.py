"""Mix sources according to target weights into shards of fixed-length word blocks.

Each source's documents are concatenated and split into numbered blocks. The schedule (see
`mix_schedule`) assigns a block to each slot of each output shard and is joined to the blocks by
index. Text is only ever aggregated per block, so a source can be arbitrarily large.

A word is a run of characters other than ASCII whitespace. Null or empty texts have size 0 and appear
in no block; long texts span multiple blocks. Null is a valid value for both source and doc_id. Rows
are deduplicated by doc_id, keeping the largest. Other columns are ignored. The output is
deterministic given the seed and the ids.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.llm.joins import DOCUMENT_KEY, select_keyed_texts
from sparkspread.llm.mix_schedule import schedule_slots
from sparkspread.operators.hot_keys import get_max_row_per_key, skew_join
from sparkspread.sinks.scratch import Checkpoint

MAX_SOURCES = 100_000

# A source-to-weight mapping (default 0), or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# In Java regexes, \s matches only ASCII whitespace.
_WORD_AND_SPACE_PATTERN = r"\S+\s*"
_DOCUMENTS_PER_STRETCH = 2048


@dataclass(frozen=True)
class Mix:
    """The blocks of a training mix and its per-document statistics.

    `blocks` has one row per slot: shard, position, source, epoch, n_words, text, and the `spans`
    (offset, doc_id, first_word, n_words) that make up the text. `documents` has one row per
    document: doc_id, source, size, and the source_size and target of its source.
    """

    blocks: DataFrame
    documents: DataFrame

    def words_taken(self) -> DataFrame:
        """Return `documents` with a `taken` column counting the words sampled from each, including repeats."""
        word_counts = (
            self.blocks.select(F.inline("spans"))
            .groupBy("doc_id")
            .agg(F.sum("n_words").alias("taken"))
        )
        return skew_join(self.documents, word_counts, ["doc_id"]).fillna({"taken": 0})

    def write_shards(self, folder: str) -> None:
        """Write the blocks as Parquet, partitioned by shard and sorted by position."""
        sorted_blocks = self.blocks.repartition("shard").sortWithinPartitions(
            "shard", "position"
        )
        sorted_blocks.write.partitionBy("shard").parquet(folder)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample `total_share` times the corpus word count, allocated across sources by weight.

    Each source is capped at `max_epochs` epochs, and any excess is redistributed to the others.
    Targets are met to the nearest word, so a source's last block in an epoch may be partial.
    Per-source totals are collected to the driver, so more than MAX_SOURCES sources raises ValueError.
    """
    word_count = F.size(
        F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s"), "")
    ).cast("long")
    row_sizes = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "source",
        word_count.alias("size"),
    )
    doc_sizes = Checkpoint(
        get_max_row_per_key(row_sizes, ["doc_id"], ["size", "text_hash", "source"])
    ).rows

    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("words")
    )
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    source_sizes = [row.words for row in sources]
    targets = compute_capped_targets(
        source_sizes,
        _resolve_weights([row.source for row in sources], weights),
        total_share,
        max_epochs,
    )
    source_targets = F.broadcast(
        docs.sparkSession.createDataFrame(
            [
                (index, *row, float(target))
                for index, (row, target) in enumerate(zip(sources, targets))
            ],
            "source_index long, source string, n_docs long, source_size long, target double",
        )
    )

    documents = skew_join(doc_sizes, source_targets, ["source"], "inner")
    packed = _pack_blocks(
        docs, _assign_word_offsets(documents.filter("size > 0"), seed), block_words
    )
    rounded_targets = [round(target) for target in targets]
    slots = schedule_slots(
        docs.sparkSession,
        source_sizes,
        rounded_targets,
        block_words,
        blocks_per_shard,
        seed,
    )
    # Spark estimates the size of `slots` from the few rows it is generated from, and would broadcast it without the hint.
    blocks = (
        slots.hint("shuffle_hash")
        .join(packed, ["source_index", "block"])
        .join(source_targets, "source_index")
    )
    return Mix(
        blocks.select(
            "shard",
            "position",
            "source",
            "epoch",
            "n_words",
            *_truncate_block(F.col("n_words")),
        ),
        documents.select("doc_id", "source", "size", "source_size", "target"),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total_share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate target word counts by weight, capping each source at `max_epochs` and redistributing the excess."""
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    targets = [Fraction(0)] * len(sizes)
    # Sources reach their caps in order of size-to-weight ratio, so a single pass is enough.
    for index in sorted(
        positive_weights, key=lambda index: sizes[index] / positive_weights[index]
    ):
        targets[index] = min(
            remaining_words * positive_weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        remaining_words -= targets[index]
        remaining_weight -= positive_weights[index]
    return targets


def _resolve_weights(sources: Sequence[str | None], weights: Weights) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(source, 0) for source in sources]
    return (list(weights) * math.ceil(len(sources) / len(weights)))[: len(sources)]


def _assign_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Assign each document a `start` word offset within its source, in pseudorandom order.

    Uses a two-level prefix sum: within small buckets of documents, then across the bucket totals.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucket_keys = ["source_index", "stretch"]
    bucketed = documents.withColumn(
        "stretch", F.pmod(doc_hash, F.ceil(F.col("n_docs") / _DOCUMENTS_PER_STRETCH))
    )

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            sum_preceding_words(
                Window.partitionBy("source_index").orderBy("stretch")
            ).alias("stretch_start"),
        )
    )
    start = F.col("stretch_start") + sum_preceding_words(
        Window.partitionBy(*bucket_keys).orderBy(doc_hash, "doc_id")
    )
    return bucketed.join(bucket_offsets, bucket_keys).select(
        *DOCUMENT_KEY, "source_index", "size", start.alias("start")
    )


def _pack_blocks(docs: DataFrame, layout: DataFrame, block_words: int) -> DataFrame:
    """Pack each source's documents into blocks with `spans`, `text` and a word count (`held`)."""
    block_indices = F.expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    span_text = F.array_join(
        F.slice("words", F.col("first_word") + 1, F.col("n_words")), ""
    )
    return (
        skew_join(select_keyed_texts(docs), layout, DOCUMENT_KEY, "inner")
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0)
        )
        .withColumn("block", F.explode(block_indices))
        .withColumn("shift", F.col("block") * block_words - F.col("start"))
        .withColumns(
            {
                "first_word": F.expr("int(greatest(shift, 0))"),
                "offset": F.expr("int(greatest(-shift, 0))"),
            }
        )
        .withColumn(
            "n_words", F.expr(f"int(least(size - first_word, {block_words} - offset))")
        )
        .withColumn("piece", span_text)
        .groupBy("source_index", "block")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("offset", "doc_id", "first_word", "n_words"))
            ).alias("spans"),
            F.array_join(
                F.sort_array(F.collect_set(F.struct("offset", "piece")))["piece"],
                "\n\n",
            ).alias("text"),
            F.max(F.col("offset") + F.col("n_words")).alias("held"),
        )
    )


def _truncate_block(n_words: Column) -> tuple[Column, Column]:
    """Truncate a block's text and spans to `n_words`. Only affects the slot where a source reaches its target."""
    truncated_text = F.array_join(
        F.slice(
            F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0), 1, n_words
        ),
        "",
    )
    spans = F.transform(
        F.filter("spans", lambda span: span["offset"] < n_words),
        lambda span: span.withField(
            "n_words", F.least(span["n_words"], n_words - span["offset"])
        ),
    )
    return F.when(n_words < F.col("held"), truncated_text).otherwise(
        F.col("text")
    ).alias("text"), spans.alias("spans")
