"""Raw zone storage: price records as JSON Lines, partitioned by ingestion year/month/day."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.functions.dates import utc_date
from sparkspread.sinks import files, formats
from sparkspread.sinks.scratch import Checkpoint
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.schemas import PRICE_RECORDS, to_ddl

SPOT_PRICES = "raw/spot_prices"

# Maps each partition column to its (1-based start, length) in a yyyy-MM-dd string.
_DATE_PARTITION_SLICES = {"year": (1, 4), "month": (6, 2), "day": (9, 2)}


def land_spot_prices(
    warehouse: Warehouse, records: DataFrame, gzipped: bool = False
) -> None:
    """Write records partitioned by UTC ingestion date, overwriting only the affected partitions."""
    run_date = utc_date("ingested_at").cast("string")
    partition_cols = {
        name: F.substring(run_date, *span)
        for name, span in _DATE_PARTITION_SLICES.items()
    }
    partitioned_df = (
        records.select(*PRICE_RECORDS)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    writer = formats.writer(partitioned_df, "json", gzipped).partitionBy(
        *partition_cols
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
        warehouse.path(SPOT_PRICES)
    )


def land_some_codes(
    warehouse: Warehouse,
    records: DataFrame,
    codes: Sequence[str],
    days: Iterable[date],
    gzipped: bool = False,
) -> None:
    """Like `land_spot_prices`, but preserve existing rows for other commodity codes in the `days` partitions."""
    existing_days = [
        day for day in days if files.exists(warehouse.spark, _folder(warehouse, day))
    ]
    existing_df = read_spot_prices(warehouse, existing_days)
    other_codes_checkpoint = Checkpoint(
        existing_df.filter(~F.col("commodity_code").isin(list(codes))).drop("run_date")
    )
    land_spot_prices(
        warehouse, records.unionByName(other_codes_checkpoint.rows), gzipped
    )
    other_codes_checkpoint.discard()


def read_spot_prices(
    warehouse: Warehouse, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the records ingested on `days` (all days by default) and add a `run_date` column."""
    base_path = warehouse.path(SPOT_PRICES)
    if days is None:
        paths = [base_path] if files.exists(warehouse.spark, base_path) else []
    else:
        paths = [_folder(warehouse, day) for day in days]
    reader = formats.create_reader(
        warehouse.spark,
        to_ddl({**PRICE_RECORDS, **dict.fromkeys(_DATE_PARTITION_SLICES, "int")}),
        "json",
    )
    raw_df = reader.load(paths, basePath=base_path) if paths else reader.load([])
    return raw_df.select(
        *PRICE_RECORDS, F.make_date(*_DATE_PARTITION_SLICES).alias("run_date")
    )


def read_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read price records from a JSON Lines directory, capturing malformed lines in `broken_line`."""
    schema = {**PRICE_RECORDS, "broken_line": "string"}
    reader = formats.create_reader(spark, to_ddl(schema), "json").option(
        "columnNameOfCorruptRecord", "broken_line"
    )
    return reader.load(path).select(*schema)


def _folder(warehouse: Warehouse, day: date) -> str:
    return warehouse.path(
        f"{SPOT_PRICES}/year={day.year:04}/month={day.month:02}/day={day.day:02}"
    )
