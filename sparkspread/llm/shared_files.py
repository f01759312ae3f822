"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Paths are URIs supported by Arrow's file systems, such as file://, hdfs://, s3:// and gs://.
"""

import uuid
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from typing import Self

import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import SparkSession

from sparkspread.sinks import files

_MAX_OPEN_FILES = 16
_BATCH_BYTES = 4 << 20


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return `folder` as a fully qualified URI, so that tasks resolve it to the same file system as Spark."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


class PartFile:
    """A content-addressed file that becomes visible only once fully written and published.

    A retried or speculative task therefore never modifies a file reported by another attempt:
    it either publishes identical bytes or uses a different name.
    """

    def __init__(self, folder: str) -> None:
        self._file_system, self._folder = pyarrow.fs.FileSystem.from_uri(folder)
        self._file_system.create_dir(self._folder)
        self._draft = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None
        )
        self._hash = xxhash.xxh3_128()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Append bytes and return their offset and length."""
        self._stream.write(data)
        self._hash.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus `suffix`, and return that name."""
        self._stream.close()
        name = f"{self._hash.hexdigest()}{suffix}"
        self._file_system.move(self._draft, f"{self._folder}/{name}")
        return name


class RangeReader:
    """Reads byte ranges from files in a directory, with an LRU cache of open file handles."""

    def __init__(self, folder: str) -> None:
        self._file_system, self._folder = pyarrow.fs.FileSystem.from_uri(folder)
        self._open: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for file in self._open.values():
            file.close()

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range, or the whole file by default."""
        if name not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.popitem(last=False)[1].close()
            self._open[name] = self._file_system.open_input_file(
                f"{self._folder}/{name}"
            )
        self._open.move_to_end(name)
        file = self._open[name]
        return file.read_at(file.size() - offset if length is None else length, offset)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting one small slice at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            yield from batch.slice(offset, 256).to_pylist()


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes, estimating size from `payload_column`."""
    pending_rows, pending_bytes = [], 0
    for row in rows:
        pending_rows.append(row)
        pending_bytes += len(row[payload_column]) + 256
        if pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending_rows, schema)
            pending_rows, pending_bytes = [], 0
    if pending_rows:
        yield pa.RecordBatch.from_pylist(pending_rows, schema)
