"""Aggregations over named price series. A commodity can have multiple series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.numeric import finite_or_null
from sparkspread.operators.hot_keys import get_max_row_per_key
from sparkspread.operators.prices import (
    PRICE_KEY,
    price_rejection_reason,
    filter_valid_prices,
)


def summarize_series(points: DataFrame) -> DataFrame:
    """Return the point count, latest price and creation time of each series. The count includes invalid points."""
    valid_point = F.when(
        price_rejection_reason().isNull(),
        F.struct("price_date", "added_at", "price_value"),
    )
    latest_point = F.max(valid_point)
    return points.groupBy("series_id", "commodity_code", "source", "frequency").agg(
        F.count("*").alias("point_count"),
        latest_point["price_date"].alias("latest_date"),
        latest_point["price_value"].alias("latest_price"),
        F.min("added_at").alias("created_at"),
    )


def compute_volume_weighted_prices(points: DataFrame) -> DataFrame:
    """Compute the volume-weighted price per commodity and day across daily series. Invalid volumes get zero weight."""
    dedup_keys = ("series_id", *PRICE_KEY)
    volume = F.greatest(finite_or_null("volume"), F.lit(0.0)).alias("volume")
    daily_points = (
        filter_valid_prices(points)
        .filter("frequency = 'daily'")
        .select(*dedup_keys, "added_at", "price_value", volume)
    )
    return (
        get_max_row_per_key(
            daily_points, dedup_keys, ("added_at", "price_value", "volume")
        )
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("series_count"),
            F.sum("volume").alias("total_volume"),
            F.avg("price_value").alias("mean_price"),
            F.expr("try_divide(sum(price_value * volume), sum(volume))").alias(
                "weighted_price"
            ),
        )
    )
