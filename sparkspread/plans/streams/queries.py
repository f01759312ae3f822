"""Queries that run a streaming job over the landed files and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table, stream_table
from sparkspread.streaming import assets, feeds, prices, signals
from sparkspread.streaming.runner import Lookup


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert prices from spot-price responses into the price table, replacing revised prices."""
    warehouse = Warehouse.fresh(spark)
    payloads_df = stream_table(spark, data_dir, "provider_payloads")
    prices.ingest_prices(
        warehouse, payloads_df, _make_catalog_lookup(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(layouts.PRICES).read()


def stream_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each commodity's latest price, return, moving average and volatility."""
    warehouse = Warehouse.fresh(spark)
    prices.track_indicators(
        warehouse, stream_table(spark, data_dir, "price_series")
    ).awaitTermination()
    return warehouse.table(layouts.INDICATORS).read().drop("recent_prices")


def stream_signal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive and append the signals."""
    warehouse = Warehouse.fresh(spark)
    requests_df = stream_table(spark, data_dir, "market_inputs")
    signals.refresh_signals(
        warehouse, requests_df, _make_catalog_lookup(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(layouts.REQUEST_SIGNALS).read()


def stream_narrative_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scoring requests to the LLM responses received within ten minutes."""
    warehouse = Warehouse.fresh(spark)
    requests_df = stream_table(spark, data_dir, "market_inputs")
    signals.match_narratives(
        warehouse, requests_df, stream_table(spark, data_dir, "model_responses")
    ).awaitTermination()
    return warehouse.table(layouts.MATCHES).read()


def stream_infra_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly disruption summary as pipeline and refinery snapshots arrive."""
    warehouse = Warehouse.fresh(spark)
    assets.summarize_weeks(
        warehouse, *_stream_snapshots(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(layouts.WEEKLY_SUMMARY).read()


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a pipeline or refinery is disrupted or restored."""
    warehouse = Warehouse.fresh(spark)
    assets.raise_alerts(
        warehouse, *_stream_snapshots(spark, data_dir)
    ).awaitTermination()
    return assets.standing_alerts(warehouse)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly failure rate of each provider feed."""
    warehouse = Warehouse.fresh(spark)
    feeds.watch_feeds(
        warehouse, stream_table(spark, data_dir, "provider_payloads")
    ).awaitTermination()
    return warehouse.table(layouts.FEED_HEALTH).read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route failed inputs from the ingest and scoring streams to a single dead-letter table."""
    warehouse = Warehouse.fresh(spark)
    payloads_df = stream_table(spark, data_dir, "provider_payloads")
    requests_df = stream_table(spark, data_dir, "market_inputs")
    feeds.sort_inputs(
        warehouse, payloads_df, requests_df, _make_catalog_lookup(spark, data_dir)
    ).awaitTermination()
    return (
        warehouse.table(layouts.DEAD_LETTERS)
        .read()
        .select("origin", "input_id", "arrived_at", "reason")
    )


def _stream_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "pipe_snapshots"), stream_table(
        spark, data_dir, "refinery_snapshots"
    )


def _make_catalog_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    return lambda: read_table(spark, data_dir, "energy_commodities")
