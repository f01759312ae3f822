"""Queries that score, validate, store and analyze trading signals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sparkspread.jobs import signals as jobs
from sparkspread.jobs.daily_run import DailyRun
from sparkspread.operators import evidence, ratings
from sparkspread.operators.prices import build_daily_history
from sparkspread.plans.defaults import DAILY_RUN_AT, REPORT_DATE
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table


def evidenced_signals(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each commodity from its recent data, with a confidence score based on data coverage."""
    table_names = (
        "energy_commodities",
        "price_series",
        "supply_demand_balance",
        "market_inputs",
    )
    return evidence.evidenced_signals(
        *(read_table(spark, data_dir, name) for name in table_names), as_of
    )


def signals_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the narrated drafts and append the valid ones to the signals table."""
    warehouse = Warehouse.fresh(spark)
    jobs.write_signals(
        warehouse, _read_drafts(spark, data_dir), _read_catalog(spark, data_dir)
    )
    return warehouse.table(layouts.SIGNALS).read()


def signal_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill signals for each commodity and price date from that commodity's prices and balances."""
    prices_df = read_table(spark, data_dir, "price_series")
    balances_df = read_table(spark, data_dir, "supply_demand_balance")
    return (
        jobs.backfill_signals(Warehouse.fresh(spark), prices_df, balances_df)
        .outputs["history"]
        .rows
    )


def rating_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading action for each commodity's latest signal."""
    return ratings.get_current_actions(_read_drafts(spark, data_dir))


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive ratings of the same commodity."""
    return ratings.build_transition_matrix(_read_drafts(spark, data_dir))


def rating_influences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's contribution to the composite score, by rating."""
    return ratings.compute_input_contributions(
        read_table(spark, data_dir, "market_inputs")
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rating against 30-day forward returns."""
    return ratings.backtest_signals(
        read_table(spark, data_dir, "market_inputs"),
        _read_daily_prices(spark, data_dir),
    )


def _read_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_drafts")


def _read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_history(read_table(spark, data_dir, "price_series"))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_commodities")
