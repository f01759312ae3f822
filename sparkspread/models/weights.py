"""Estimate signal component weights from forward returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import COMPONENT_WEIGHTS, COMPONENTS
from sparkspread.functions.columns import map_lookup
from sparkspread.functions.numeric import clamp
from sparkspread.models.regression import least_squares
from sparkspread.operators.ratings import compute_signal_outcomes


def fit_component_weights(
    requests: DataFrame, prices: DataFrame, limit_pct: float = 50.0
) -> DataFrame:
    """Regress each signal's 30-day return, clipped to [-limit_pct, limit_pct], on its four component scores."""
    outcomes = compute_signal_outcomes(requests, prices).withColumn(
        "target", clamp("move_pct", -limit_pct, limit_pct)
    )
    fit = least_squares(outcomes.filter("target IS NOT NULL"), [], COMPONENTS, "target")
    terms = F.arrays_zip(
        F.lit(["intercept", *COMPONENTS]).alias("term"),
        F.concat(F.array("intercept"), "slopes").alias("coefficient"),
    )
    return fit.select(F.inline(terms), "examples").select(
        "term",
        "coefficient",
        map_lookup("term", COMPONENT_WEIGHTS).alias("current_weight"),
        "examples",
    )
