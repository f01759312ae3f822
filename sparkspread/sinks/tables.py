"""Keyed tables on plain Parquet, with idempotent writes.

A write reads and rewrites only the affected partitions, and any Parquet reader can use the
result. A table allows one writer at a time: a concurrent writer fails.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from sparkspread.functions.dates import month_start, utc_date
from sparkspread.sinks import files
from sparkspread.sinks.counting import write_and_count
from sparkspread.sinks.leases import sole_writer
from sparkspread.sinks.scratch import ScratchDirectory, cached
from sparkspread.sources.schemas import Schema, to_ddl

_MONTH_PARTITION_COLUMN = "partition_month"
_SMALL_FILE_BYTES = 8 << 20

# Marker files in a staging directory: staging is complete, and a later run has finished publishing it.
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
# The subdirectory of a staging directory that holds the new rows.
_STAGED_ROWS_DIR = "rows"

# Versions of the partitions that this process wrote in full, and may therefore delete when it replaces them.
_own_versions: set[str] = set()


class IncompleteWriteError(RuntimeError):
    """A partition swap is in progress or was interrupted, so the table may be missing rows."""


@dataclass(frozen=True)
class Partitioning:
    """A derived partition column. All versions of a key must map to the same partition."""

    name: str
    derive: Callable[[], Column]

    def value(self) -> Column:
        """Return the partition value as a string, which avoids the year limits of Python dates."""
        return F.coalesce(self.derive().cast("string"), F.lit("none"))


def by_month(date_column: str) -> Partitioning:
    """Partition by the calendar month of a date column."""
    return Partitioning(_MONTH_PARTITION_COLUMN, lambda: month_start(date_column))


def by_utc_month(timestamp_column: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning(
        _MONTH_PARTITION_COLUMN, lambda: month_start(utc_date(timestamp_column))
    )


def by_hash(key_column: str, buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets, for tables without a time dimension."""
    return Partitioning(
        "partition_bucket", lambda: F.pmod(F.xxhash64(key_column), F.lit(buckets))
    )


@dataclass(frozen=True)
class TableLayout:
    """The name, schema, key columns and partitioning of a stored table."""

    name: str
    columns: Schema
    keys: Sequence[str] = ()
    partitioning: Partitioning | None = None


class StoredTable:
    """A Parquet table under a warehouse's root directory. Each write returns a row count."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout) -> None:
        self._spark = spark
        self.layout = layout
        self._partitioning = layout.partitioning
        self._is_writing = False
        self._staging = f"{root}/staging/{layout.name}"
        self._retired = f"{root}/retired/{layout.name}"
        self.path = f"{root}/{layout.name}"

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return files.exists(self._spark, self.path) or bool(self._unpublished())

    def read(self) -> DataFrame:
        """Read the full table. The result is empty before the first write."""
        return self._stored().select(*self.layout.columns)

    def read_months(self, first: date, last: date) -> DataFrame:
        """Read a month-partitioned table from the month of `first` through the month of `last`."""
        return self._read_where(
            F.col(_MONTH_PARTITION_COLUMN).between(str(first.replace(day=1)), str(last))
        )

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the partitions with the given values."""
        return self._read_where(self._folder().isin(list(values)))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to."""
        if self._partitioning is None or not self.exists():
            return self.read()
        # Collects one value per month or bucket, so the list does not grow with the row count.
        return self.read_partitions(
            value
            for (value,) in df.select(self._partitioning.value()).distinct().collect()
        )

    def editions(self) -> dict[str, str]:
        """Return a version token for each partition that changes whenever its rows change."""
        return {
            folder.rpartition("=")[2]: self._edition(folder)
            for folder in self._partition_folders(self.path)
        }

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table yet."""
        if not self.exists():
            return df
        # An anti-join cannot broadcast its left side. Finding the matching stored rows first with a
        # semi-join lets a small batch be broadcast, which avoids shuffling every stored key.
        return df.alias("incoming").join(
            self._twins_of(df), self._same_key(), "left_anti"
        )

    def append(self, df: DataFrame) -> int:
        """Append rows as new files, without checking for existing keys."""
        with self.writing():
            return write_and_count(self._arranged(df), self._add_files)

    def insert_new(self, df: DataFrame) -> int:
        """Deduplicate by key and insert only new keys, so that the write is idempotent."""
        with self.writing():
            return self.append(
                self.unseen(
                    df.select(*self.layout.columns).dropDuplicates(
                        list(self.layout.keys)
                    )
                )
            )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the partitions that `df` maps to. Intended for results that can be recomputed."""
        with self.writing():
            return write_and_count(self._arranged(df), self._overwrite)

    def upsert(
        self, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Upsert rows, using `deduplicate` to reduce stored and incoming rows to one per key.

        Returns the number of keys inserted or updated, and rewrites only their partitions. If the
        deduplicated rows include the partition column, they are written without another shuffle.
        """
        df = df.select(*self.layout.columns)
        with self.writing():
            if not self.exists():
                return write_and_count(
                    self._arranged(deduplicate(df), trust_folder=True), self._add_files
                )
            partition = self._partitioning.value() if self._partitioning else F.lit("")
            with cached(self._twins_of(df)) as matched_df:
                deduplicated_df = deduplicate(matched_df.unionByName(df)).select(
                    *self.layout.columns
                )
                change_counts = dict(
                    deduplicated_df.exceptAll(matched_df)
                    .groupBy(partition)
                    .count()
                    .collect()
                )
            if change_counts:
                combined_df = self.read_partitions(change_counts).unionByName(
                    df.filter(partition.isin(list(change_counts)))
                )
                self._swap_in(
                    self._arranged(deduplicate(combined_df), trust_folder=True)
                )
            return sum(change_counts.values())

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Replace the partitions that `df` maps to with the result of `combine` on their stored rows and `df`."""
        with self.writing():
            merged_df = combine(self.read_near(df), df)
            return (
                self._swap_in(self._arranged(merged_df))
                if self.exists()
                else self.append(merged_df)
            )

    def compact(self, tolerated_files: int = 16) -> int:
        """Compact the partitions in which appends have left more than `tolerated_files` small files."""
        if not self.exists():
            return 0
        with self.writing():
            small_files_df = self._stored().filter(
                F.col("_metadata.file_size") < _SMALL_FILE_BYTES
            )
            file_counts = (
                small_files_df.groupBy(self._folder())
                .agg(F.count_distinct("_metadata.file_path"))
                .collect()
            )
            partitions_to_compact = [
                value for value, count in file_counts if count > tolerated_files
            ]
            if not partitions_to_compact:
                return 0
            df = self.read_partitions(partitions_to_compact)
            return self._swap_in(
                self._arranged(df) if self._partitioning else df.hint("rebalance")
            )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the table's exclusive write lease for a block, first completing any interrupted partition swap.

        Every write acquires it automatically. Use it explicitly when a write depends on an earlier read.
        """
        if self._is_writing:
            yield
            return
        with sole_writer(self._spark, self._staging):
            for staging_path in self._unpublished():
                self._publish(staging_path)
                files.touch(self._spark, f"{staging_path}/{_PUBLISHED}")
            self._is_writing = True
            try:
                yield
            finally:
                self._is_writing = False

    def _twins_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key matches a row of `df`."""
        return (
            self.read_near(df)
            .alias("stored")
            .join(df.alias("incoming"), self._same_key(), "left_semi")
        )

    def _same_key(self) -> list[Column]:
        return [
            F.col(f"incoming.{key}").eqNullSafe(F.col(f"stored.{key}"))
            for key in self.layout.keys
        ]

    def _unpublished(self) -> list[str]:
        return [
            staging_path
            for staging_path in files.list_children(self._spark, self._staging)
            if files.exists(self._spark, f"{staging_path}/{_READY}")
            if not files.exists(self._spark, f"{staging_path}/{_PUBLISHED}")
        ]

    def _swap_in(self, prepared_df: DataFrame) -> int:
        """Replace partitions with rows derived from those same partitions.

        The swap is not atomic, so the result is fully staged first. If the run is interrupted
        mid-swap, the next run completes it from the staging directory.
        """
        staging_dir = ScratchDirectory(self._spark, "merge", self._staging)
        count = write_and_count(
            prepared_df,
            lambda df: self._writer(df).save(f"{staging_dir.path}/{_STAGED_ROWS_DIR}"),
        )
        _own_versions.update(
            map(
                self._edition,
                self._partition_folders(f"{staging_dir.path}/{_STAGED_ROWS_DIR}"),
            )
        )
        files.touch(self._spark, f"{staging_dir.path}/{_READY}")
        self._publish(staging_dir.path)
        staging_dir.discard()
        return count

    def _publish(self, staging_path: str) -> None:
        """Move the remaining staged partitions into the table, archiving replaced data written by other runs."""
        data_path = f"{staging_path}/{_STAGED_ROWS_DIR}"
        archive_path = f"{self._retired}/{staging_path.rpartition('/')[2]}"
        for folder in self._partition_folders(data_path):
            relative_path = folder.removeprefix(data_path)
            if files.exists(self._spark, self.path + relative_path):
                version = self._edition(self.path + relative_path)
                backup_path = (
                    f"{staging_path}/replaced"
                    if version in _own_versions
                    else archive_path
                )
                files.move(
                    self._spark, self.path + relative_path, backup_path + relative_path
                )
                _own_versions.discard(version)
            files.move(self._spark, folder, self.path + relative_path)

    def _edition(self, folder: str) -> str:
        """Compute a partition's version by hashing its file names, which are never reused."""
        names = [folder.rpartition("=")[2]] if self._partitioning else []
        names += [
            path.removeprefix(folder)
            for path in files.list_children(self._spark, folder)
        ]
        return hashlib.sha256(" ".join(names).encode()).hexdigest()

    def _partition_folders(self, path: str) -> list[str]:
        if self._partitioning:
            return [
                child
                for child in files.list_children(self._spark, path)
                if "=" in child.removeprefix(path)
            ]
        return [path] if files.exists(self._spark, path) else []

    def _folder(self) -> Column:
        """Return the partition column, or an empty string literal for an unpartitioned table."""
        return F.col(self._partitioning.name) if self._partitioning else F.lit("")

    def _read_where(self, partition_filter: Column) -> DataFrame:
        return self._stored().filter(partition_filter).select(*self.layout.columns)

    def _stored(self) -> DataFrame:
        if self._unpublished():
            raise IncompleteWriteError(
                f"{self.path} is being rewritten. If that load has stopped, run it again."
            )
        return self._scan(self.path)

    def _scan(self, path: str) -> DataFrame:
        schema = dict(self.layout.columns)
        if self._partitioning:
            schema[self._partitioning.name] = "string"
        paths = [path] if files.exists(self._spark, path) else []
        return self._spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _arranged(self, df: DataFrame, trust_folder: bool = False) -> DataFrame:
        """Cast to the declared schema and rebalance so that large partitions are written by multiple tasks.

        With `trust_folder`, input that already has the partition column is assumed to be distributed by it.
        """
        cast_exprs = [
            f"CAST(`{name}` AS {data_type})"
            for name, data_type in self.layout.columns.items()
        ]
        if self._partitioning is None:
            return df.selectExpr(*cast_exprs)
        partition_col = self._partitioning.name
        if trust_folder and partition_col in df.columns:
            return df.selectExpr(*cast_exprs, partition_col)
        return (
            df.selectExpr(*cast_exprs)
            .withColumn(partition_col, self._partitioning.value())
            .hint("rebalance", partition_col)
        )

    def _writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        writer = prepared_df.write.format("parquet")
        return (
            writer.partitionBy(self._partitioning.name)
            if self._partitioning
            else writer
        )

    def _add_files(self, prepared_df: DataFrame) -> None:
        self._writer(prepared_df).mode("append").save(self.path)

    def _overwrite(self, prepared_df: DataFrame) -> None:
        self._writer(prepared_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
