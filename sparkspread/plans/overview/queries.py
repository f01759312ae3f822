"""Queries across all tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkspread.jobs.refresh import WarehouseRefresh
from sparkspread.operators.audit import audit_column_completeness
from sparkspread.operators.views import build_market_overview, register_views
from sparkspread.plans.defaults import REPORT_DATE, WEEKLY_RUN_AT
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table, read_verified_table

AUDITED_TABLES = (
    "energy_commodities",
    "price_series",
    "supply_demand_balance",
    "pipe_snapshots",
    "refinery_snapshots",
    "signal_drafts",
)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    run_at: datetime = WEEKLY_RUN_AT,
) -> DataFrame:
    """Load all inputs into one warehouse, run the reports, and return data coverage per commodity."""
    refresh = WarehouseRefresh(
        Warehouse.fresh(spark), partial(read_table, spark, data_dir), as_of, run_at
    )
    refresh.run().raise_if_partial()
    return refresh.coverage()


def warehouse_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the core tables against their declared schemas and report column completeness."""
    return audit_column_completeness(
        {name: read_verified_table(spark, data_dir, name) for name in AUDITED_TABLES}
    )


def market_overview_views(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Register the three SQL views and query them for one summary row per energy type."""
    register_views(partial(read_table, spark, data_dir), as_of)
    return build_market_overview(spark, as_of)
