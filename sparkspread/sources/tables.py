"""Readers for a directory of input tables, each a Parquet file or directory named <table>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from sparkspread.sources.schemas import INPUT_TABLES, to_ddl

# Approximate micro-batch size limit for a stream that is processing a backlog.
_BYTES_PER_BATCH = 16 << 30


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored table or has a different type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_verified_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table after validating its stored schema, since a missing column would be read as nulls."""
    actual_types = dict(
        spark.read.option("mergeSchema", True)
        .parquet(f"{folder}/{name}.parquet")
        .dtypes
    )
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in INPUT_TABLES[name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"Table {name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return read_table(spark, folder, name)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files as they arrive, in micro-batches limited by size or by `files_per_batch`."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _BYTES_PER_BATCH)
    )
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name])).option(*rate_limit)
    # File streams reject a path to a single file, but accept a glob that matches a file or directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
