"""Intermediate results written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from sparkspread.sinks import files
from sparkspread.sinks.counting import write_and_count

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a one-machine session may leave it unset."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temp directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(
        prefix="sparkspread-", ignore_cleanup_errors=True
    )


class ScratchDirectory:
    """A uniquely named scratch directory. This library never deletes anything outside of these."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent_dir: str | None = None
    ) -> None:
        self._spark = spark
        self.path = (
            f"{parent_dir or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )

    def discard(self, relative_path: str = "") -> None:
        """Recursively delete the directory, or only `relative_path` within it if given."""
        file_system, hadoop_path = files.resolve_hadoop_path(
            self._spark, f"{self.path}/{relative_path}"
        )
        file_system.delete(hadoop_path, True)


class Checkpoint:
    """A DataFrame materialized to the checkpoint directory to truncate its lineage.

    `rows` reads it back, with accurate size statistics for join planning. `count` is the row count,
    or the number of rows matching `counting`, collected during the write. Filters on the
    `partition_cols` columns benefit from partition pruning.
    """

    def __init__(
        self,
        frame: DataFrame,
        counting: Column | None = None,
        partition_cols: Sequence[str] = (),
    ) -> None:
        spark = frame.sparkSession
        self._folder = ScratchDirectory(spark, "snapshot")
        path = self._folder.path
        partition_by = list(partition_cols) or None
        self.count: int = write_and_count(
            frame, lambda df: df.write.parquet(path, partitionBy=partition_by), counting
        )
        self.rows: DataFrame = spark.read.schema(frame.schema).parquet(path)

    def discard(self) -> None:
        """Delete the checkpoint files. Call only when `rows` will not be read again."""
        self._folder.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
