"""Indicators over daily prices, with lookbacks measured in observations regardless of date gaps.

All indicators share the same window partitioning and ordering, so any combination costs one
shuffle and one sort. There is no look-ahead: no row depends on a later date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.functions.numeric import (
    annualized_pct,
    percent_change,
    round_half_away,
    simple_return,
)

RETURN_OBSERVATIONS = 30
ROLLING_OBSERVATIONS = 20

# Maximum number of prices needed to compute a commodity's latest indicators.
INDICATOR_DEPTH = max(RETURN_OBSERVATIONS, ROLLING_OBSERVATIONS) + 1


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by commodity code and ordered by ascending price date."""
    return Window.partitionBy("commodity_code").orderBy("price_date")


def trailing_window(observations: int) -> WindowSpec:
    """Return a window over the last `observations` rows, including the current row."""
    return date_ordered_window().rowsBetween(1 - observations, 0)


def lagged_price(observations: int) -> Column:
    """Return the commodity's price lagged by `observations` rows."""
    return F.lag("price_value", observations).over(date_ordered_window())


def moving_mean(observations: int) -> Column:
    """Return the unrounded moving average price, or null until the window is full."""
    return F.when(
        F.row_number().over(date_ordered_window()) >= observations,
        F.avg("price_value").over(trailing_window(observations)),
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Add an unrounded `daily_return_pct`, keeping only rows whose previous price is positive."""
    returns = daily.withColumn(
        "daily_return_pct", percent_change("price_value", lagged_price(1))
    )
    return returns.filter("daily_return_pct IS NOT NULL")


def with_period_return(
    daily: DataFrame, observations: int = RETURN_OBSERVATIONS
) -> DataFrame:
    """Add the lagged `past_price` and `return_pct`, which is null unless `past_price` is positive."""
    return daily.withColumn("past_price", lagged_price(observations)).withColumn(
        "return_pct", round_half_away(percent_change("price_value", "past_price"))
    )


def with_volatility(
    daily: DataFrame, observations: int = ROLLING_OBSERVATIONS
) -> DataFrame:
    """Add `volatility_pct`, the annualized rolling population standard deviation of simple returns.

    Returns with a non-positive base price are skipped. The result is 0 if there is insufficient
    history or the window contains no valid returns.
    """
    rolling_stddev = F.stddev_pop("_return").over(trailing_window(observations))
    return (
        daily.withColumn("_return", simple_return("price_value", lagged_price(1)))
        .withColumn(
            "_deviation",
            F.when(
                F.row_number().over(date_ordered_window()) > observations,
                rolling_stddev,
            ),
        )
        .withColumn(
            "volatility_pct",
            fill_null(round_half_away(annualized_pct("_deviation")), 0.0),
        )
        .drop("_return", "_deviation")
    )


def with_moving_average(
    daily: DataFrame, observations: int = ROLLING_OBSERVATIONS
) -> DataFrame:
    """Add `moving_avg`, the rounded moving average price, which is null until the window is full."""
    return daily.withColumn("moving_avg", moving_mean(observations)).withColumn(
        "moving_avg", round_half_away("moving_avg")
    )


def compute_latest_indicators(daily: DataFrame) -> DataFrame:
    """Return one row per commodity with its latest price, indicators and underlying `recent_prices`."""
    recency_window = Window.partitionBy("commodity_code").orderBy(F.desc("price_date"))
    recent = daily.withColumn("_age", F.row_number().over(recency_window)).filter(
        F.col("_age") <= INDICATOR_DEPTH
    )
    indicators = (
        recent.transform(with_period_return)
        .transform(with_moving_average)
        .transform(with_volatility)
    )
    return indicators.groupBy("commodity_code").agg(
        F.max("price_date").alias("latest_date"),
        F.max_by("price_value", "price_date").alias("latest_price"),
        *(
            F.max_by(name, "price_date").alias(name)
            for name in ("return_pct", "moving_avg", "volatility_pct")
        ),
        F.sort_array(
            F.collect_list(F.struct("price_date", "price_value", "ingested_at"))
        ).alias("recent_prices"),
    )
