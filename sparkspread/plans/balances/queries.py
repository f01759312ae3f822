"""Queries on weekly supply and demand."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.functions.dates import timestamp_literal
from sparkspread.jobs import balances as jobs
from sparkspread.operators import balances, views
from sparkspread.plans.defaults import BACKFILL_END, WEEKLY_RUN_AT
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table


def balance_table_load(
    spark: SparkSession, data_dir: str, backfill_end: datetime = BACKFILL_END
) -> DataFrame:
    """Upsert the weekly reports, backfill first, so that revisions replace earlier figures."""
    warehouse = Warehouse.fresh(spark)
    reports = _read_balance_reports(spark, data_dir)
    is_backfill = F.col("reported_at") < timestamp_literal(backfill_end)
    for batch_filter in (is_backfill, ~is_backfill):
        jobs.load_balances(warehouse, reports.filter(batch_filter))
    return warehouse.table(layouts.BALANCES).read()


def supply_demand_job(
    spark: SparkSession, data_dir: str, run_at: datetime = WEEKLY_RUN_AT
) -> DataFrame:
    """Write a report of each commodity's implied balance, inventory cover and risk over the last 52 weeks."""
    return (
        jobs.report_supply_demand(
            Warehouse.fresh(spark), _read_balance_reports(spark, data_dir), run_at
        )
        .outputs["report"]
        .rows
    )


def supply_demand_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly inventory cover, risk and deviation from the prior four weeks, and register the SQL view."""
    fundamentals = balances.compute_fundamentals(
        _read_balance_reports(spark, data_dir),
        read_table(spark, data_dir, "energy_commodities"),
    )
    return views.register_temp_view(fundamentals, views.FUNDAMENTALS_VIEW)


def drawdown_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the episodes during which a commodity's inventory cover stayed Low or Critical."""
    return balances.find_low_cover_episodes(_read_balance_reports(spark, data_dir))


def inventory_seasonal_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's inventory with the same week in the previous five years."""
    return balances.compare_inventory_to_seasonal_range(
        _read_balance_reports(spark, data_dir)
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each week's reported inventory change with the difference in inventory levels."""
    return balances.reconcile_inventory(_read_balance_reports(spark, data_dir))


def balance_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revisions changed each week's balance and whether they changed its risk level."""
    return balances.compute_revision_impact(_read_balance_reports(spark, data_dir))


def _read_balance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supply_demand_balance")
