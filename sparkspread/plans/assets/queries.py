"""Queries on pipes, refineries and their networks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.domain import ALL, CRUDE_OIL
from sparkspread.functions.dates import timestamp_literal
from sparkspread.jobs import assets as jobs
from sparkspread.operators import infrastructure, networks, views
from sparkspread.operators.assets import build_registry_overview
from sparkspread.plans.defaults import BACKFILL_END, REPORT_DATE, WEEKLY_RUN_AT
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table


def infrastructure_job(
    spark: SparkSession, data_dir: str, run_at: datetime = WEEKLY_RUN_AT
) -> DataFrame:
    """Run the weekly asset job for crude oil and for all commodities, and return the summary history."""
    warehouse = Warehouse.fresh(spark)
    pipes = _read_pipes(spark, data_dir)
    refineries = _read_refineries(spark, data_dir)
    jobs.report_commodities(
        warehouse, pipes, refineries, run_at, (CRUDE_OIL, ALL)
    ).raise_if_partial()
    return warehouse.table(layouts.SUMMARY_HISTORY).read()


def asset_registry_merge(
    spark: SparkSession, data_dir: str, backfill_end: datetime = BACKFILL_END
) -> DataFrame:
    """Merge the snapshots, backfill first, into the current pipe and refinery tables."""
    warehouse = Warehouse.fresh(spark)
    pipes = _read_pipes(spark, data_dir)
    refineries = _read_refineries(spark, data_dir)
    is_backfill = F.col("received_at") < timestamp_literal(backfill_end)
    for batch_filter in (is_backfill, ~is_backfill):
        jobs.merge_snapshots(
            warehouse, pipes.filter(batch_filter), refineries.filter(batch_filter)
        )
    return build_registry_overview(
        warehouse.table(layouts.PIPES).read(),
        warehouse.table(layouts.REFINERIES).read(),
    )


def pipe_status_report(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = WEEKLY_RUN_AT,
    commodity: str = CRUDE_OIL,
) -> DataFrame:
    """Return the utilization and disruption flag of each pipe for a commodity (crude oil by default)."""
    return infrastructure.pipe_report(_read_pipes(spark, data_dir), run_at, commodity)


def refinery_status_report(
    spark: SparkSession, data_dir: str, run_at: datetime = WEEKLY_RUN_AT
) -> DataFrame:
    """Return the throughput, unused capacity and estimated outage of each refinery."""
    return infrastructure.refinery_report(_read_refineries(spark, data_dir), run_at)


def infrastructure_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disruption status and offline capacity of each pipe and refinery, and register the SQL view."""
    monitor = infrastructure.build_disruption_monitor(
        _read_pipes(spark, data_dir), _read_refineries(spark, data_dir)
    )
    return views.register_temp_view(monitor, views.DISRUPTION_VIEW)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pipe or refinery outage with its duration and peak capacity loss."""
    return infrastructure.outages(
        _read_pipes(spark, data_dir), _read_refineries(spark, data_dir)
    )


def asset_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, outage count and mean time to restore for each pipe and refinery."""
    return infrastructure.compute_reliability(
        _read_pipes(spark, data_dir), _read_refineries(spark, data_dir)
    )


def offline_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly refinery capacity and outages by country, by region and overall."""
    return infrastructure.roll_up_refinery_capacity(_read_refineries(spark, data_dir))


def country_transit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pipe and refinery capacity currently offline in each country."""
    return infrastructure.compute_country_exposure(
        _read_pipes(spark, data_dir), _read_refineries(spark, data_dir)
    )


def spare_capacity_cover(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report whether each energy type's spare capacity covers its current offline capacity."""
    snapshots = _read_pipes(spark, data_dir), _read_refineries(spark, data_dir)
    reports = read_table(spark, data_dir, "supply_demand_balance")
    return infrastructure.compare_outages_to_spare_capacity(
        *snapshots, reports, _read_catalog(spark, data_dir), as_of
    )


def outage_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly pipe outages with price changes for each energy type."""
    records = read_table(spark, data_dir, "price_series")
    return infrastructure.compare_outages_to_prices(
        _read_pipes(spark, data_dir), records, _read_catalog(spark, data_dir)
    )


def pipe_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each commodity's pipe network."""
    return networks.find_pipe_systems(_read_pipes(spark, data_dir))


def disruption_downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every hub downstream of a disruption, along with its nearest disrupted pipe."""
    return networks.find_hubs_downstream_of_disruptions(_read_pipes(spark, data_dir))


def supply_route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hubs are unreachable, or reachable only by a longer route, while pipes are closed."""
    return networks.compute_supply_distances(_read_pipes(spark, data_dir))


def hub_supply_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each hub's supply is offline and how much depends on a single pipe."""
    return networks.compute_hub_dependence(_read_pipes(spark, data_dir))


def _read_pipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pipe_snapshots")


def _read_refineries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refinery_snapshots")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_commodities")
