"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two bigram models are trained: a target model on the target texts and a background model on all
documents. They share a vocabulary and smoothing, so their per-token losses are comparable.

Counts are exact, and neither the counts nor the vocabulary are collected or broadcast. Documents
are stored in bounded-size chunks, which make two round trips to hash-partitioned shards. First,
each chunk sends its word counts and receives vocabulary IDs. Then it sends its n-gram counts and
receives corpus-wide totals. This pre-aggregation limits skew: even the most frequent word or n-gram
reaches its shard only once per chunk. Results preserve the request order, so they need no keys.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.text import encode_utf8, hash_words
from sparkspread.sinks.scratch import Checkpoint

BIGRAM_WEIGHT = 0.5

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
# Unigrams use _NOTHING as their history. The empty n-gram (_NOTHING, _NOTHING) holds the total token count.
_NOTHING, _BOUNDARY, _UNKNOWN, _FIRST_WORD = range(4)

_CHUNK_SCHEMA = "n_bytes long, doc_ids array<long>, places binary, words binary"
_COUNTS_SCHEMA = "shard long, chunk long, is_target boolean, tally binary"
_WORD_IDS_SCHEMA = "shard long, chunk long, n_known long, numbers binary"
_TOTALS_SCHEMA = "shard long, chunk long, totals binary"
_LOSS_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, min_count: int = 2, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """Return doc_id, n_tokens, target_loss, background_loss and their difference, `score`, for each row.

    Losses are mean bits per token. A lower score means the document is more similar to `target`.
    Tokens are words and runs of punctuation, followed by an end-of-text token, which is the only
    token of a null or empty text. The vocabulary contains every token that occurs at least
    `min_count` times in either the target or the documents, regardless of corpus size.
    All other tokens map to a single unknown token. Bigram probabilities are interpolated with
    add-one smoothed unigram probabilities, which are uniform for an empty target. The background
    model uses leave-one-out counts so that rare phrases do not inflate their own probability.
    Duplicate rows are counted and scored separately, and other columns are ignored.
    """
    combined = _chunk_texts(docs, chunk_bytes, is_target=False).unionByName(
        _chunk_texts(target, chunk_bytes, is_target=True)
    )
    chunks = Checkpoint(
        combined.withColumn("chunk", F.monotonically_increasing_id())
    ).rows
    n_shards = math.ceil((chunks.agg(F.sum("n_bytes")).first()[0] or 1) / chunk_bytes)
    word_ids, vocab_size = _assign_word_ids(chunks, min_count, n_shards)
    models = _BigramModels(vocab_size + _FIRST_WORD - 1, n_shards)

    grouped_chunks = chunks.select("chunk", "is_target", "doc_ids", "places").groupBy(
        "chunk"
    )
    ngram_counts = grouped_chunks.cogroup(word_ids.groupBy("chunk")).applyInArrow(
        lambda chunk, shard_results: models.tally(chunk, shard_results), _COUNTS_SCHEMA
    )
    totals = ngram_counts.groupBy("shard").applyInArrow(
        _aggregate_ngram_counts, _TOTALS_SCHEMA
    )
    losses = grouped_chunks.cogroup(
        word_ids.unionByName(totals, allowMissingColumns=True).groupBy("chunk")
    ).applyInArrow(
        lambda chunk, shard_results: models.losses(chunk, shard_results), _LOSS_SCHEMA
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _chunk_texts(texts: DataFrame, chunk_bytes: int, is_target: bool) -> DataFrame:
    """Tokenize texts and group them into chunks of about `chunk_bytes`, one row per chunk."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes, doc_ids, hashes = 0, [], []
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py()
                # Add per-row overhead so that empty texts count towards the chunk size.
                n_bytes += len(text) + 16
                doc_ids.append(doc_id)
                hashes.append(
                    hash_words(_TOKEN_PATTERN.findall(text.decode(errors="replace")))
                )
                if n_bytes >= chunk_bytes:
                    yield _encode_chunk(n_bytes, doc_ids, hashes)
                    n_bytes, doc_ids, hashes = 0, [], []
        if doc_ids:
            yield _encode_chunk(n_bytes, doc_ids, hashes)

    encoded = texts.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    return encoded.mapInArrow(build_chunks, _CHUNK_SCHEMA).withColumn(
        "is_target", F.lit(is_target)
    )


def _encode_chunk(
    n_bytes: int, doc_ids: list[int | None], hashes: list[np.ndarray]
) -> pa.RecordBatch:
    """Dictionary-encode a chunk as word counts sorted by hash and 1-based token indexes. Index 0 ends a text."""
    words, indexes, counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    indexes = np.insert(
        indexes + 1, np.cumsum([len(doc_hashes) for doc_hashes in hashes]), 0
    )
    compressed = {
        "places": [_compress_columns([indexes])],
        "words": [_compress_columns([words.view(np.int64), counts])],
    }
    return pa.record_batch(
        {
            "n_bytes": [n_bytes],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            **compressed,
        }
    )


def _assign_word_ids(
    chunks: DataFrame, min_count: int, n_shards: int
) -> tuple[DataFrame, int]:
    """Return the word IDs (`numbers`) for each shard and chunk, and the vocabulary size."""

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            word_counts = _unpack(chunk["words"][0], 2)
            # Range-partition by hash, so concatenating results in shard order restores the word order.
            shards = (word_counts[0].view(np.uint64) >> 32).view(
                np.int64
            ) * n_shards >> 32
            yield from _split_counts_by_shard(chunk, shards, word_counts).to_batches()

    def assign_ids(tallies: pa.Table) -> pa.Table:
        (words, counts), is_target, end_offsets = _concat_shard_counts(tallies, 2)
        indexes = _factorize_keys(words)
        in_vocab = (
            _sum_counts_by_index(indexes, counts, is_target).max(axis=0) >= min_count
        )
        vocab_ids = (
            _FIRST_WORD
            + (np.cumsum(in_vocab) - 1) * n_shards
            + tallies["shard"][0].as_py()
        )
        word_ids = [
            _compress_columns([part])
            for part in np.split(
                np.where(in_vocab, vocab_ids, _UNKNOWN)[indexes], end_offsets[:-1]
            )
        ]
        n_known = np.full(len(tallies), in_vocab.sum())
        return pa.table(
            {
                "shard": tallies["shard"],
                "chunk": tallies["chunk"],
                "n_known": n_known,
                "numbers": word_ids,
            }
        )

    sharded_counts = chunks.select("chunk", "is_target", "words").mapInArrow(
        partition_words, _COUNTS_SCHEMA
    )
    shard_results = Checkpoint(
        sharded_counts.groupBy("shard").applyInArrow(assign_ids, _WORD_IDS_SCHEMA)
    ).rows
    vocab_size = (
        shard_results.select("shard", "n_known")
        .distinct()
        .agg(F.sum("n_known"))
        .first()[0]
        or 0
    )
    return shard_results.drop("n_known"), vocab_size


def _aggregate_ngram_counts(tallies: pa.Table) -> pa.Table:
    """Return the target and background totals for each document chunk's n-grams in one shard."""
    (histories, tokens, counts), is_target, end_offsets = _concat_shard_counts(
        tallies, 3
    )
    indexes = _factorize_keys(
        _factorize_keys(histories) * len(tokens) + _factorize_keys(tokens)
    )
    sums = _sum_counts_by_index(indexes, counts, is_target)
    doc_mask = ~tallies["is_target"].to_numpy()
    totals = [
        _compress_columns(sums[:, part])
        for part, is_doc in zip(np.split(indexes, end_offsets[:-1]), doc_mask)
        if is_doc
    ]
    return (
        tallies.select(["shard", "chunk"])
        .filter(doc_mask)
        .append_column("totals", pa.array(totals, pa.binary()))
    )


@dataclass(frozen=True)
class _BigramModels:
    n_types: int
    n_shards: int

    def tally(self, chunk: pa.Table, shard_results: pa.Table) -> pa.Table:
        """Count a chunk's n-grams and return one row per destination shard."""
        word_ids, tokens, _, bigrams = self._ngrams(chunk, shard_results)
        distinct_bigrams, bigram_counts = np.unique(bigrams, return_counts=True)
        counts = np.concatenate([np.bincount(tokens), bigram_counts])
        counts[_NOTHING] = len(tokens)
        id_pairs, shards, order = self._by_shard(word_ids, distinct_bigrams)
        return _split_counts_by_shard(
            chunk, shards[order], np.vstack([*id_pairs, counts]).take(order, axis=1)
        )

    def losses(self, chunk: pa.Table, shard_results: pa.Table) -> pa.Table:
        """Compute each document's mean loss under both models. Target chunks are not scored."""
        if chunk["is_target"][0].as_py():
            empty_ints = np.empty(0, np.int64)
            empty_floats = np.empty(0)
            return pa.table(
                {
                    "doc_id": empty_ints,
                    "n_tokens": empty_ints,
                    "target_loss": empty_floats,
                    "background_loss": empty_floats,
                }
            )
        word_ids, tokens, histories, bigrams = self._ngrams(chunk, shard_results)
        distinct_bigrams, bigram_indexes = np.unique(bigrams, return_inverse=True)
        order = self._by_shard(word_ids, distinct_bigrams)[-1]
        doc_starts = np.flatnonzero(histories == _BOUNDARY)
        n_tokens = np.diff(doc_starts, append=len(tokens))
        target_totals, background_totals = _concat_shard_results(
            shard_results, "totals", 2
        )

        def compute_mean_losses(totals: np.ndarray, n_held_out: int) -> np.ndarray:
            counts = np.empty(len(order))
            counts[order] = totals
            unigram_counts, bigram_counts = np.split(counts, [len(word_ids)])
            unigram_probs = (unigram_counts[tokens] - n_held_out + 1) / (
                unigram_counts[_NOTHING] - n_held_out + self.n_types
            )
            history_counts = unigram_counts[histories] - n_held_out
            bigram_probs = np.where(
                history_counts > 0,
                (bigram_counts[bigram_indexes] - n_held_out)
                / np.maximum(history_counts, 1),
                unigram_probs,
            )
            token_losses = -np.log2(
                BIGRAM_WEIGHT * bigram_probs + (1 - BIGRAM_WEIGHT) * unigram_probs
            )
            return np.add.reduceat(token_losses, doc_starts) / n_tokens

        losses = {
            "target_loss": compute_mean_losses(target_totals, 0),
            "background_loss": compute_mean_losses(background_totals, 1),
        }
        return pa.table(
            {"doc_id": chunk["doc_ids"][0].values, "n_tokens": n_tokens, **losses}
        )

    def _ngrams(
        self, chunk: pa.Table, shard_results: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a chunk's distinct word IDs, its tokens and histories as indexes into them, and its bigram keys.

        The indexes of _NOTHING and _BOUNDARY equal their IDs. A boundary ends one text and starts the next.
        """
        all_ids = np.append(
            [_NOTHING, _BOUNDARY], _concat_shard_results(shard_results, "numbers", 1)
        )
        word_ids, indexes = np.unique(all_ids, return_inverse=True)
        tokens = indexes[_BOUNDARY:].astype(np.int32)[_unpack(chunk["places"][0], 1)[0]]
        histories = np.roll(tokens, 1)
        return (
            word_ids,
            tokens,
            histories,
            histories.astype(np.int64) * len(word_ids) + tokens,
        )

    def _by_shard(
        self, word_ids: np.ndarray, bigrams: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the ID pairs, shard assignments and shard sort order for all unigrams followed by `bigrams`."""
        id_pairs = [
            word_ids[indexes]
            for indexes in np.divmod(
                np.append(np.arange(len(word_ids)), bigrams), len(word_ids)
            )
        ]
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        hashes = (
            id_pairs[0].view(np.uint64) * multiplier + id_pairs[1].view(np.uint64)
        ) * multiplier >> np.uint64(24)
        shards = hashes.view(np.int64) % self.n_shards
        return (
            id_pairs,
            shards,
            np.argsort(shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"),
        )


def _split_counts_by_shard(
    chunk: pa.Table | pa.RecordBatch, shards: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Split a chunk's counts, which must be sorted by shard, into one row per shard."""
    shard_ids, starts, sizes = np.unique(shards, return_index=True, return_counts=True)
    parts = [
        _compress_columns(counts[:, start : start + size])
        for start, size in zip(starts, sizes)
    ]
    chunk_metadata = {
        name: pa.repeat(chunk[name][0], len(shard_ids))
        for name in ("chunk", "is_target")
    }
    return pa.table(
        {"shard": shard_ids, **chunk_metadata, "tally": pa.array(parts, pa.binary())}
    )


def _concat_shard_counts(
    tallies: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's concatenated counts, an is_target flag per entry, and each chunk's end offset."""
    parts = [_unpack(payload, n_columns) for payload in tallies["tally"]]
    sizes = [part.shape[1] for part in parts]
    return (
        np.hstack(parts),
        np.repeat(tallies["is_target"].to_numpy(), sizes),
        np.cumsum(sizes),
    )


def _concat_shard_results(
    shard_results: pa.Table, column_name: str, n_columns: int
) -> np.ndarray:
    """Decompress one column of a chunk's shard results and concatenate it in shard order."""
    parts = [
        _unpack(payload, n_columns)
        for payload in shard_results.sort_by("shard")[column_name].drop_null()
    ]
    return np.hstack([np.empty((n_columns, 0), np.int64), *parts])


def _sum_counts_by_index(
    indexes: np.ndarray, counts: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Sum counts by index, separately for the target and the background."""
    return np.array(
        [np.bincount(indexes, counts * mask) for mask in (is_target, ~is_target)],
        np.int64,
    )


def _factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Return each key's index among the distinct keys."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns with zstd. Bytes are grouped by significance, since the high bytes are mostly zero."""
    byte_planes = (
        np.ascontiguousarray(columns, np.int64)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(value: pa.BinaryScalar, n_columns: int) -> np.ndarray:
    payload = value.as_py()
    byte_planes = np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True),
        np.uint8,
    )
    return (
        np.column_stack(byte_planes.reshape(8, -1))
        .view(np.int64)
        .reshape(n_columns, -1)
    )
