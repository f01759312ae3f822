"""Commodity return profiles: daily returns as mean-centred unit vectors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import weekdays_between
from sparkspread.functions.numeric import is_finite
from sparkspread.operators.hot_keys import get_max_row_per_key
from sparkspread.operators.indicators import daily_returns
from sparkspread.operators.prices import filter_valid_prices


def build_return_profiles(
    records: DataFrame, first: date, last: date, min_observations: int = 40
) -> DataFrame:
    """Build each commodity's `profile` from its weekday returns from `first` to `last`, filling missing returns with 0.

    Profiles are centred and L2-normalized, so the dot product of two is their Pearson correlation.
    Commodities with too few returns or zero variance are dropped.
    """
    # Only the latest price before `first` is needed, as the base price, so earlier dates share one deduplication key.
    date_key = F.greatest("price_date", F.lit(first - timedelta(days=1))).alias("slot")
    order_cols = ("price_date", "ingested_at", "price_value")
    prices = (
        filter_valid_prices(records)
        .filter(F.col("price_date") <= last)
        .select("commodity_code", date_key, *order_cols)
    )
    returns = daily_returns(
        get_max_row_per_key(prices, ("commodity_code", "slot"), order_cols)
    )

    weekdays = weekdays_between(first, last)
    return_pct = F.col("daily_return_pct")
    n_returns = F.count("*")
    mean = F.sum(return_pct) / len(weekdays)
    # Sum of squared deviations over both the days with a return and the zero-filled days.
    sum_squares = (
        n_returns * (F.var_pop(return_pct) + (F.avg(return_pct) - mean) ** 2)
        + (len(weekdays) - n_returns) * mean**2
    )
    return_stats = (
        returns.filter("weekday(price_date) < 5")
        .groupBy("commodity_code")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("price_date", return_pct))
            ).alias("changes"),
            mean.alias("mean"),
            F.sqrt(sum_squares).alias("length"),
        )
        .filter(
            (F.size("changes") >= min_observations)
            & (F.col("length") > 0)
            & is_finite("length")
        )
    )

    def normalize_return(day: Column) -> Column:
        return (
            fill_null(F.try_element_at("changes", day), 0.0) - F.col("mean")
        ) / F.col("length")

    return return_stats.select(
        "commodity_code",
        F.transform(F.lit(weekdays), normalize_return).alias("profile"),
    )


def compute_centroids(profiles: DataFrame, group_col: str) -> DataFrame:
    """Return the profile count (`members`) and mean profile (`centre`) for each value of `group_col`."""
    return (
        profiles.select(group_col, F.posexplode("profile").alias("day", "value"))
        .groupBy(group_col, "day")
        .agg(F.count("*").alias("members"), F.avg("value").alias("mean"))
        .groupBy(group_col)
        .agg(
            F.max("members").alias("members"),
            F.sort_array(F.collect_list(F.struct("day", "mean"))).alias("days"),
        )
        .selectExpr(group_col, "members", "days.mean AS centre")
    )


def offset_from_centroid() -> Column:
    """Subtract the group's centroid (`centre`) from each `profile`, element-wise."""
    return F.zip_with("profile", "centre", lambda value, mean: value - mean)
