"""Lookups and updates for the commodity catalog, which has one row per code.

The catalog grows with the market, so joins to it have no broadcast hint. Spark broadcasts it
while its measured size allows and otherwise uses a shuffle join, splitting skewed partitions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import DEFAULT_UNIT, UNKNOWN
from sparkspread.functions.columns import is_filled, fill_null
from sparkspread.functions.dates import timestamp_literal
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sources.schemas import CATALOG


def filter_by_codes(df: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Filter to the given commodity codes, or return all rows when `codes` is None."""
    return df if codes is None else df.filter(F.col("commodity_code").isin(list(codes)))


def get_tracked_commodities(
    catalog: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the code, name and series ID of the requested commodities that have a spot-price series."""
    tracked = catalog.filter(is_filled("eia_series_id")).selectExpr(
        "code AS commodity_code", "name AS commodity_name", "eia_series_id AS series_id"
    )
    return filter_by_codes(tracked, codes)


def with_tracking(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `is_tracked` (whether the code has a spot-price series) and `commodity_name`, defaulting to the code."""
    tracked = get_tracked_commodities(catalog).selectExpr(
        "commodity_code", "commodity_name", "true AS is_tracked"
    )
    return skew_join(df, tracked, ["commodity_code"]).select(
        *df.columns,
        F.coalesce("commodity_name", "commodity_code").alias("commodity_name"),
        F.isnotnull("is_tracked").alias("is_tracked"),
    )


def with_catalog_details(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add name, energy type and unit, defaulting to the code, 'Unknown' and dollars per barrel respectively."""
    details = catalog.selectExpr(
        "code AS commodity_code", "name AS commodity_name", "energy_type", "unit"
    )
    return df.join(details, "commodity_code", "left").withColumns(
        {
            "commodity_name": F.coalesce("commodity_name", "commodity_code"),
            "energy_type": fill_null("energy_type", UNKNOWN),
            "unit": fill_null("unit", DEFAULT_UNIT),
        }
    )


def get_energy_types(catalog: DataFrame) -> DataFrame:
    """Return the code and energy type of each commodity whose energy type is not null."""
    return catalog.filter("energy_type IS NOT NULL").selectExpr(
        "code AS commodity_code", "energy_type"
    )


def merge_entries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per code), overwriting existing entries only if the update is newer.

    Existing entries keep their ID and any columns missing from `updates`.
    """
    joined = stored.alias("stored").join(updates.alias("sent"), "code", "full")
    is_newer = F.expr(
        "stored.updated_at IS NULL OR sent.updated_at > stored.updated_at"
    )
    merged_columns = {name: F.col(f"stored.{name}") for name in CATALOG}
    merged_columns |= {
        name: F.when(is_newer, F.col(f"sent.{name}")).otherwise(merged_columns[name])
        for name in updates.columns
    }
    merged_columns |= {
        "code": F.col("code"),
        "commodity_id": F.coalesce("stored.commodity_id", "sent.commodity_id"),
    }
    return joined.select(*(value.alias(name) for name, value in merged_columns.items()))


def refresh_prices(
    catalog: DataFrame, latest_prices: DataFrame, run_at: datetime
) -> DataFrame:
    """Update catalog prices to each code's `latest_price`, adding `previous_price` and `price_date`."""
    quotes = latest_prices.selectExpr(
        "commodity_code AS code", "latest_date AS price_date", "latest_price"
    )
    refreshed = catalog.join(quotes, "code", "left").withColumns(
        {
            "previous_price": F.col("current_price"),
            "current_price": F.coalesce("latest_price", "current_price"),
            "updated_at": F.when(
                F.isnull("latest_price"), F.col("updated_at")
            ).otherwise(timestamp_literal(run_at)),
        }
    )
    return refreshed.select(*CATALOG, "previous_price", "price_date")
