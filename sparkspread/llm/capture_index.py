"""A two-level index of WARC captures, searchable by URL or domain without a full scan.

Captures are encoded as CDXJ lines: a reversed-host URL key, a timestamp and JSON. The lines are sorted
globally and stored as gzip blocks. Each shard has a sparse block index (`directory`) with the first key
and byte range of every block. A lookup is routed to the shards with an overlapping key range,
binary-searches their block indexes, range-reads only the matching blocks, and binary-searches their lines.

Shards are range-partitioned on the full line, so a URL with many captures can span several shards and
its lookup several tasks. Lookups are deduplicated, and a lookup with no match returns no rows.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.llm.joins import get_shuffle_partitions
from sparkspread.llm.shared_files import (
    PartFile,
    RangeReader,
    iter_rows,
    to_record_batches,
    qualify_path,
)
from sparkspread.llm.text import map_texts
from sparkspread.llm.urls import reverse_host, target_uri, url_key
from sparkspread.llm.warc import CAPTURE_SCHEMA

_SHARD_SCHEMA = "first_key binary, last_key binary, blocks string, directory string"
_LINE_SCHEMA = pa.schema({"line": pa.binary()})
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


@dataclass(frozen=True)
class CaptureIndex:
    """A sharded capture index stored under `folder`."""

    spark: SparkSession
    folder: str

    def build(
        self,
        captures: DataFrame,
        n_shards: int | None = None,
        lines_per_block: int = 1000,
    ) -> None:
        """Index `captures`, by default with one shard per shuffle partition. Fails if the index already exists."""
        timestamp = F.regexp_replace("captured_at", r"\D", "")
        capture_json = F.to_json(
            F.struct("uri", "captured_at", "digest", "record", "response")
        )
        write = partial(
            _write_shard,
            folder=qualify_path(self.spark, self.folder),
            lines_per_block=lines_per_block,
        )
        (
            captures.select(
                F.concat_ws(" ", url_key("uri"), timestamp, capture_json)
                .cast("binary")
                .alias("line")
            )
            .repartitionByRange(n_shards or get_shuffle_partitions(self.spark), "line")
            .sortWithinPartitions("line")
            .mapInArrow(write, _SHARD_SCHEMA)
            .write.parquet(f"{self.folder}/shards")
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures with the same URL key as any `url`."""
        return self._find(
            urls.select(target_uri("url").alias("uri")),
            F.concat(url_key("uri"), F.lit(" ")),
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures for each `domain` and its subdomains, on any port."""
        with_delimiters = domains.select(
            "domain", F.explode(F.lit([")", ",", ":"])).alias("end")
        ).dropna()
        return self._find(
            with_delimiters, F.concat(reverse_host(F.col("domain")), "end")
        ).distinct()

    def _find(self, lookups: DataFrame, prefix: Column) -> DataFrame:
        shards = sorted(
            map(
                tuple,
                self.spark.read.schema(_SHARD_SCHEMA)
                .parquet(f"{self.folder}/shards")
                .collect(),
            )
        )
        first_keys, last_keys = (
            [bytes(shard[column]) for shard in shards] for column in (0, 1)
        )

        def find_shard_ids(key_prefix: bytes) -> list[int]:
            return list(
                range(
                    bisect_left(last_keys, key_prefix),
                    bisect_left(first_keys, key_prefix + _MAX_KEY_SENTINEL),
                )
            )

        shard = F.explode(map_texts(find_shard_ids, "prefix", pa.list_(pa.int32())))
        search = partial(
            _search_shards,
            folder=qualify_path(self.spark, self.folder),
            files=[shard[2:] for shard in shards],
        )
        return (
            lookups.select(prefix.alias("prefix"))
            .distinct()
            .select(shard.alias("shard"), F.col("prefix").cast("binary"))
            .repartition(max(len(shards), 1), "shard")
            .sortWithinPartitions("shard", "prefix")
            .mapInArrow(search, "line binary")
            .select(
                F.from_json(
                    F.split(F.col("line").cast("string"), " ", 3)[2], CAPTURE_SCHEMA
                ).alias("capture")
            )
            .select("capture.*")
        )


class Shard:
    """A single index shard with its block index loaded in memory."""

    def __init__(self, reader: RangeReader, blocks: str, directory: str) -> None:
        entries = [
            line.split(b"\t") for line in reader.read(directory).split(b"\n")[:-1]
        ]
        self._first_keys = [key for key, _, _ in entries]

        def read_block(block_id: int) -> list[bytes]:
            _, offset, length = entries[block_id]
            return gzip.decompress(reader.read(blocks, int(offset), int(length))).split(
                b"\n"
            )[:-1]

        # Cache recent blocks so that sorted lookups avoid rereading them.
        self._block = lru_cache(maxsize=2)(read_block)

    def lines_starting(self, prefix: bytes) -> Iterator[bytes]:
        """Yield the lines that start with `prefix`.

        Matches may begin one block before the first block whose first key has the prefix.
        """
        upper_bound = prefix + _MAX_KEY_SENTINEL
        for block_id in range(
            max(bisect_left(self._first_keys, prefix) - 1, 0),
            bisect_left(self._first_keys, upper_bound),
        ):
            lines = self._block(block_id)
            yield from lines[
                bisect_left(lines, prefix) : bisect_left(lines, upper_bound)
            ]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    lines = map(itemgetter("line"), iter_rows(batches))
    if not (block := list(islice(lines, lines_per_block))):
        return
    data_file = PartFile(folder)
    index_file = PartFile(folder)
    first_key = _extract_key(block[0])
    while block:
        offset, length = data_file.append(
            gzip.compress(b"\n".join(block) + b"\n", compresslevel=6, mtime=0)
        )
        index_file.append(b"%s\t%d\t%d\n" % (_extract_key(block[0]), offset, length))
        last_key = _extract_key(block[-1])
        block = list(islice(lines, lines_per_block))
    file_names = {
        "blocks": [data_file.publish(".cdxj.gz")],
        "directory": [index_file.publish(".idx")],
    }
    yield pa.record_batch(
        {"first_key": [first_key], "last_key": [last_key], **file_names}
    )


def _extract_key(line: bytes) -> bytes:
    """Return the URL key of a CDXJ line, including the trailing space."""
    return line[: line.index(b" ") + 1]


def _search_shards(
    batches: Iterator[pa.RecordBatch], folder: str, files: list[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as reader:
        for shard_id, lookups in groupby(iter_rows(batches), itemgetter("shard")):
            shard = Shard(reader, *files[shard_id])
            matches = (
                {"line": line}
                for lookup in lookups
                for line in shard.lines_starting(lookup["prefix"])
            )
            yield from to_record_batches(matches, _LINE_SCHEMA, "line")
