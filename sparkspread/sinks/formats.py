"""File formats for reports and exports, with read and write options for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ISO 8601 in UTC with microsecond precision; Spark's default truncates to milliseconds.
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": r"\N"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable (each file is read by a single task), so cap the records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}

_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "csv": {**_ISO_TIMESTAMP_OPTIONS, **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS},
}
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"timeZone": "UTC"},
    "csv": {"timeZone": "UTC", "multiLine": True, **_CSV_OPTIONS},
}
FORMATS = tuple(_WRITE_OPTIONS)


def serialize_for_format(df: DataFrame, file_format: str) -> DataFrame:
    """Serialize array, map and struct columns to JSON for CSV. Return `df` unchanged for other formats."""
    nested_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    return (
        df.withColumns({name: F.to_json(name) for name in nested_cols})
        if nested_cols and file_format == "csv"
        else df
    )


def writer(df: DataFrame, file_format: str, gzipped: bool = False) -> DataFrameWriter:
    """Create a writer for one of FORMATS ('json' is JSON Lines). Text can be `gzipped`, which readers auto-detect."""
    return df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **(_GZIP_OPTIONS if gzipped else {})
    )


def create_reader(
    spark: SparkSession, schema: StructType | str, file_format: str
) -> DataFrameReader:
    """Create a reader for files produced by `writer`."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )
