"""Queries on landed provider responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkspread.jobs.prices import ingest_spot_prices, review_failed_fetches
from sparkspread.operators import feeds
from sparkspread.plans.defaults import REPLAY_REVIEW_AT
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table


def spot_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spot-price responses into price records and write them as JSON Lines, partitioned by fetch date."""
    status = ingest_spot_prices(
        Warehouse.fresh(spark),
        _read_payloads(spark, data_dir),
        _read_catalog(spark, data_dir),
    )
    return status.outputs["records"].rows


def spot_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the spot-price responses of any series into price points, without a catalog lookup."""
    return feeds.parse_spot_points(_read_payloads(spark, data_dir)).drop("added_at")


def petroleum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the weekly and monthly petroleum supply responses into rows."""
    return feeds.parse_petroleum_supply(_read_payloads(spark, data_dir))


def petroleum_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest value in each weekly petroleum summary into a balance row."""
    return feeds.parse_summary_balances(_read_payloads(spark, data_dir))


def payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed responses and invalid spot-price elements, each with an error reason."""
    return feeds.find_payload_errors(_read_payloads(spark, data_dir))


def fred_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quoted price for each FRED series."""
    return feeds.get_latest_quotes(_read_payloads(spark, data_dir))


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day quotes for the two crude benchmarks and natural gas side by side."""
    return feeds.build_quote_board(
        _read_payloads(spark, data_dir), _read_catalog(spark, data_dir)
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status and record counts of spot-price fetches by day and commodity."""
    return feeds.summarize_fetches(
        _read_payloads(spark, data_dir), _read_catalog(spark, data_dir)
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, run_at: datetime = REPLAY_REVIEW_AT
) -> DataFrame:
    """Identify failed fetches resolved by a later fetch, and write those still pending replay."""
    return (
        review_failed_fetches(
            Warehouse.fresh(spark), _read_payloads(spark, data_dir), run_at
        )
        .outputs["failures"]
        .rows
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_payloads")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_commodities")
