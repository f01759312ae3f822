"""Deduplicate overlapping and revised price records to one price per commodity and day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.dates import month_start
from sparkspread.functions.numeric import is_finite
from sparkspread.operators.hot_keys import (
    get_max_row_per_key,
    estimate_sort_partitions,
    preaggregate_skewed_keys,
)

PRICE_KEY = ("commodity_code", "price_date")

# Lookback for the base price of a calendar return: 30 days plus a margin for market closures.
RETURN_LOOKBACK_DAYS = 35


def price_rejection_reason() -> Column:
    """Return a price record's rejection reason, or null if it is valid. Zero and negative prices are valid."""
    return (
        F.when(F.isnull("price_date"), "missing_date")
        .when(F.isnull("price_value"), "missing_price")
        .when(~is_finite("price_value"), "not_finite")
    )


def filter_valid_prices(records: DataFrame) -> DataFrame:
    """Keep records with a non-null date and a finite price."""
    return records.filter(F.isnotnull("price_date") & is_finite("price_value"))


def daily_prices(records: DataFrame) -> DataFrame:
    """Return the latest ingested price per code and date, breaking ties by highest price. Keeps `ingested_at`."""
    valid_prices = filter_valid_prices(records).select(
        *PRICE_KEY, "price_value", "ingested_at"
    )
    return get_max_row_per_key(valid_prices, PRICE_KEY, ("ingested_at", "price_value"))


def build_daily_history(records: DataFrame) -> DataFrame:
    """Compute `daily_prices` over a full history, counting the records first to size the partitions.

    Large inputs are repartitioned by code into partitions of bounded size before sorting, so downstream
    windows by code and date need no extra shuffle or sort. Only skewed codes are pre-aggregated.
    """
    num_partitions = estimate_sort_partitions(records)
    if num_partitions is None:
        return daily_prices(records)
    projected_df = records.select(*PRICE_KEY, "price_value", "ingested_at")
    return daily_prices(
        preaggregate_skewed_keys(
            projected_df, ["commodity_code"], daily_prices
        ).repartition(num_partitions, "commodity_code")
    )


def winning_records(records: DataFrame, apart_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one full record per code and date. `apart_by` adds columns to the deduplication key.

    Precedence is latest ingestion time, highest price, then smallest source and name, so the result
    does not depend on load order.
    """
    precedence = F.struct(
        (-F.unix_micros("ingested_at")).alias("negated_time"),
        (-F.col("price_value")).alias("negated_price"),
        "source",
        F.isnull("commodity_name"),
        "commodity_name",
    )
    return (
        records.groupBy(*apart_by, *PRICE_KEY)
        .agg(F.min(precedence).alias("winner"))
        .selectExpr(
            "commodity_code",
            "winner.commodity_name",
            "price_date",
            "-winner.negated_price AS price_value",
            "winner.source",
            "timestamp_micros(-winner.negated_time) AS ingested_at",
            *apart_by,
        )
    )


def fill_price_gaps(records: DataFrame, supplementary: DataFrame) -> DataFrame:
    """Append supplementary prices for the (code, date) pairs that have no valid price in `records`.

    To reduce the shuffle, records are aggregated to one row per code and month with a bitmask of priced days.
    """
    code = F.col("commodity_code")
    month = month_start("price_date")
    day_bit = F.expr("shiftleft(1L, dayofmonth(price_date))")
    monthly_bitmasks = (
        filter_valid_prices(records)
        .groupBy(code.alias("_code"), month.alias("_month"))
        .agg(F.bit_or(day_bit).alias("_days"))
    )
    is_priced = [
        code == F.col("_code"),
        month == F.col("_month"),
        day_bit.bitwiseAND(F.col("_days")) != 0,
    ]
    return records.unionByName(
        supplementary.join(monthly_bitmasks, is_priced, "left_anti")
    )


def get_boundary_prices(
    records: DataFrame, as_of: date, days: int = RETURN_LOOKBACK_DAYS
) -> DataFrame:
    """Return each code's latest price on or before `as_of` and its earliest price in the last `days` days.

    Both are aggregated directly from the raw records, so only one row per code is shuffled.
    """
    order_cols = ("price_date", "ingested_at", "price_value")
    in_lookback = F.col("price_date") >= as_of - timedelta(days=days)
    return (
        filter_valid_prices(records)
        .filter(F.col("price_date") <= as_of)
        .groupBy("commodity_code")
        .agg(
            F.max(F.struct(*order_cols)).alias("newest"),
            F.max(
                F.when(in_lookback, F.struct(-F.unix_date("price_date"), *order_cols))
            ).alias("oldest"),
        )
        .selectExpr(
            "commodity_code",
            "newest.price_date AS latest_date",
            "newest.price_value AS latest_price",
            "oldest.price_date AS base_date",
            "oldest.price_value AS base_price",
        )
    )
