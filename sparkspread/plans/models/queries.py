"""Queries that fit and apply statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkspread.models.clusters import cluster_profiles
from sparkspread.models.demand import forecast_consumption
from sparkspread.models.direction import predict_up_probabilities
from sparkspread.models.peers import find_correlated_peers
from sparkspread.models.profiles import build_return_profiles
from sparkspread.models.weights import fit_component_weights
from sparkspread.operators.prices import build_daily_history
from sparkspread.plans import defaults
from sparkspread.sources.tables import read_table


def score_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit component score weights to forward returns and report them alongside the fixed weights."""
    daily_df = build_daily_history(read_table(spark, data_dir, "price_series"))
    return fit_component_weights(read_table(spark, data_dir, "market_inputs"), daily_df)


def price_direction_model(
    spark: SparkSession, data_dir: str, train_end: date = defaults.DIRECTION_TRAIN_END
) -> DataFrame:
    """Predict the probability that a commodity's price is higher five observations later."""
    return predict_up_probabilities(
        build_daily_history(read_table(spark, data_dir, "price_series")), train_end
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, train_end: date = defaults.DEMAND_TRAIN_END
) -> DataFrame:
    """Forecast each commodity's weekly consumption a quarter ahead, alongside the reported actuals."""
    return forecast_consumption(
        read_table(spark, data_dir, "supply_demand_balance"), train_end
    )


def commodity_clusters(
    spark: SparkSession, data_dir: str, as_of: date = defaults.REPORT_DATE
) -> DataFrame:
    """Cluster commodities by return profile, regardless of their catalog classification."""
    return cluster_profiles(_load_return_profiles(spark, data_dir, as_of))


def approx_correlated_peers(
    spark: SparkSession, data_dir: str, as_of: date = defaults.REPORT_DATE
) -> DataFrame:
    """Find each commodity's three most correlated peers of the same energy type, as hedge candidates."""
    return find_correlated_peers(
        _load_return_profiles(spark, data_dir, as_of),
        read_table(spark, data_dir, "energy_commodities"),
    )


def _load_return_profiles(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return build_return_profiles(
        read_table(spark, data_dir, "price_series"),
        as_of - defaults.PROFILE_SPAN,
        as_of,
    )
