"""Incremental state of each commodity's latest prices, persisted between runs so the history is scanned only once."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.operators.hot_keys import estimate_sort_partitions
from sparkspread.operators.indicators import INDICATOR_DEPTH
from sparkspread.operators.prices import daily_prices
from sparkspread.sinks import files, layouts
from sparkspread.sinks.warehouse import Warehouse

_STATE_FOLDER = "state/recent_prices"
# Manifest, written last. Lists the versions of the price table's monthly partitions that the snapshot covers.
_EDITIONS = "_EDITIONS"


def recent_prices(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the stored prices needed to compute indicators for `as_of` or any later date.

    These are each code's latest INDICATOR_DEPTH prices up to that date, regardless of age, plus all
    later prices. Priced dates are never deleted, so the result can be derived from an earlier
    snapshot and the monthly partitions that have changed since. No other partitions are read.
    """
    spark = warehouse.spark
    price_table = warehouse.table(layouts.PRICES)
    versions = price_table.editions()
    state_path = _find_latest_state_folder(warehouse, as_of)
    processed_versions = (
        files.read_text(spark, f"{state_path}/{_EDITIONS}").split()
        if state_path
        else []
    )
    candidates = price_table.read_partitions(
        [
            month
            for month, version in versions.items()
            if version not in processed_versions
        ]
    )
    if state_path:
        candidates = candidates.unionByName(
            spark.read.schema(candidates.schema).parquet(state_path)
        )
    if num_partitions := estimate_sort_partitions(candidates):
        candidates = candidates.repartition(num_partitions, "commodity_code")

    is_future = F.col("price_date") > as_of
    recency_rank = F.dense_rank().over(
        Window.partitionBy("commodity_code", is_future).orderBy(F.desc("price_date"))
    )
    prices = daily_prices(
        candidates.withColumn("age", recency_rank).filter(
            is_future | (F.col("age") <= INDICATOR_DEPTH)
        )
    )
    snapshot = warehouse.save(f"{_STATE_FOLDER}/{as_of}-{uuid.uuid4().hex}", prices)
    files.write_text(
        spark, f"{snapshot.path}/{_EDITIONS}", "\n".join(versions.values())
    )
    return snapshot.rows


def _find_latest_state_folder(warehouse: Warehouse, as_of: date) -> str | None:
    upper_bound = warehouse.path(f"{_STATE_FOLDER}/{as_of}~")
    folders = [
        folder
        for folder in files.list_children(
            warehouse.spark, warehouse.path(_STATE_FOLDER)
        )
        if folder < upper_bound
    ]
    return next(
        (
            folder
            for folder in folders[::-1]
            if files.exists(warehouse.spark, f"{folder}/{_EDITIONS}")
        ),
        None,
    )
