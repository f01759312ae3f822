"""The root directory where jobs store their tables, reports, exports and streaming checkpoints."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sparkspread.sinks import formats
from sparkspread.sinks.counting import write_and_count
from sparkspread.sinks.scratch import ScratchDirectory
from sparkspread.sinks.tables import StoredTable, TableLayout

Result = TypeVar("Result")


@dataclass(frozen=True)
class WriteResult:
    """The output path and row count of a write, with a DataFrame that reads the output back."""

    path: str
    count: int
    rows: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """A directory accessible to every executor. Jobs write only to the subdirectories they specify."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, ScratchDirectory(spark, "warehouse").path)

    def path(self, name: str) -> str:
        """Return the full path of a subdirectory."""
        return f"{self.root}/{name}"

    def table(self, layout: TableLayout) -> StoredTable:
        """Return the table for `layout`, whether or not it has been written yet."""
        return StoredTable(self.spark, self.root, layout)

    def save(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        gzipped: bool = False,
    ) -> WriteResult:
        """Write a DataFrame to the named subdirectory, overwriting any previous output."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name a subfolder of the warehouse.")
        path = self.path(name)
        df = formats.serialize_for_format(df, file_format)
        count = write_and_count(
            df,
            lambda output_df: formats.writer(output_df, file_format, gzipped)
            .mode("overwrite")
            .save(path),
        )
        return WriteResult(
            path,
            count,
            formats.create_reader(self.spark, df.schema, file_format).load(path),
        )

    def write_together(self, **writes: Callable[[], Result]) -> dict[str, Result]:
        """Run writes to different paths concurrently, so that straggler tasks do not leave the cluster idle.

        Waits for all writes to finish, then raises the first failure or returns the results by name.
        """
        # The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
        inherit_context = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(inherit_context(write))
                for name, write in writes.items()
            }
        return {name: future.result() for name, future in futures.items()}
