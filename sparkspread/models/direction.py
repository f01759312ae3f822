"""Predict the probability that a price is higher a fixed number of observations later."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.functions.numeric import clamp, simple_return
from sparkspread.models.regression import fit_probability
from sparkspread.operators.indicators import date_ordered_window, lagged_price
from sparkspread.operators.prices import PRICE_KEY
from sparkspread.sinks.scratch import Checkpoint

_MOMENTUM_LAGS = (1, 5, 10, 20)

# Larger returns mostly come from bad price data and must not dominate the fit.
_MAX_ABS_RETURN = 0.2


def predict_up_probabilities(
    prices: DataFrame, train_end_date: date, horizon: int = 5
) -> DataFrame:
    """Return the predicted `up_probability` and the actual `went_up` label for each price after `train_end_date`.

    The logistic regression features are momentum, deviation from the expanding mean, and a flat-price
    flag. To avoid leakage, it trains only on prices whose outcome was known by `train_end_date`.
    """
    base_prices = {f"momentum_{lag}": lagged_price(lag) for lag in _MOMENTUM_LAGS}
    base_prices["from_mean"] = F.avg("price_value").over(date_ordered_window())
    features = {
        name: fill_null(
            clamp(
                simple_return("price_value", name), -_MAX_ABS_RETURN, _MAX_ABS_RETURN
            ),
            0.0,
        )
        for name in base_prices
    }
    features["is_flat"] = F.expr(
        "double(price_value <=> momentum_1 AND price_value <=> momentum_5)"
    )
    label_cols = {
        "went_up": F.lead("price_value", horizon).over(date_ordered_window())
        > F.col("price_value"),
        "known_on": F.lead("price_date", horizon).over(date_ordered_window()),
    }
    dataset = Checkpoint(
        prices.withColumns(base_prices | label_cols)
        .withColumns(features)
        .select(*PRICE_KEY, *features, *label_cols)
    ).rows
    probability = fit_probability(
        dataset.filter(F.col("known_on") <= train_end_date), list(features), "went_up"
    )
    return dataset.filter(F.col("price_date") > train_end_date).select(
        *PRICE_KEY, probability.alias("up_probability"), "went_up"
    )
