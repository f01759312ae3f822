"""Weekly consumption forecasts."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.functions.numeric import sum_columns, finite_or_null
from sparkspread.models.regression import least_squares
from sparkspread.operators.balances import BALANCE_KEY, weekly_balances

_DAYS_PER_YEAR = 365.25

# Values beyond this factor above or below the commodity's median are treated as unit errors, not seasonality.
_OUTLIER_FACTOR = 5


def forecast_consumption(
    reports: DataFrame,
    train_end_date: date,
    horizon_weeks: int = 13,
    min_history: int = 52,
) -> DataFrame:
    """Return the forecast, last known value and actual for each report in the `horizon_weeks` after `train_end_date`.

    Fits a linear trend and annual seasonality per commodity, replacing outliers with the commodity's median.
    If the history does not determine the coefficients, the forecast falls back to the last known value.
    """
    years = F.datediff("date", F.lit(train_end_date)) / _DAYS_PER_YEAR
    features = {
        "trend": years,
        "wave_sine": F.sin(years * math.tau),
        "wave_cosine": F.cos(years * math.tau),
    }
    demand = (
        weekly_balances(reports, "consumption_mbd")
        .filter("consumption_mbd > 0")
        .withColumns(features)
    )
    consumption = F.col("consumption_mbd")
    median = F.col("median")
    is_inlier = consumption.between(median / _OUTLIER_FACTOR, median * _OUTLIER_FACTOR)
    history = (
        demand.filter(F.col("date") <= train_end_date)
        .withColumn(
            "median", F.median(consumption).over(Window.partitionBy("commodity_code"))
        )
        .withColumn("plausible_mbd", F.when(is_inlier, consumption).otherwise(median))
    )
    holdout = demand.filter(
        (F.col("date") > train_end_date)
        & (F.col("date") <= train_end_date + timedelta(weeks=horizon_weeks))
    )

    naive_forecast = F.max_by("consumption_mbd", "date").alias("naive_mbd")
    fits = least_squares(
        history, ["commodity_code"], list(features), "plausible_mbd", naive_forecast
    )
    prediction = F.col("intercept") + sum_columns(
        F.col("slopes")[i] * F.col(name) for i, name in enumerate(features)
    )
    return holdout.join(
        fits.filter(F.col("examples") >= min_history), "commodity_code"
    ).select(
        *BALANCE_KEY,
        F.greatest(
            F.coalesce(finite_or_null(prediction), "naive_mbd"), F.lit(0.0)
        ).alias("forecast_mbd"),
        "naive_mbd",
        F.col("consumption_mbd").alias("actual_mbd"),
    )
