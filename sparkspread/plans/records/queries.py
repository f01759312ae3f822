"""Queries that conform raw records to their data models and maintain the catalog."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sparkspread.jobs import records as jobs
from sparkspread.plans.defaults import REPORT_DATE, WEEKLY_RUN_AT
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table


def conform_balance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw balance records and export them with IDs and derived measures."""
    return _load_conformed_records(spark, data_dir, "balance")


def conform_pipe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw pipeline records and export them with IDs, utilization and a disruption flag."""
    return _load_conformed_records(spark, data_dir, "pipe")


def conform_refinery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw refinery records and export them with IDs and recomputed throughput."""
    return _load_conformed_records(spark, data_dir, "refinery")


def conform_signal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw signal records and export them with a recomputed composite score and rating."""
    return _load_conformed_records(spark, data_dir, "signal")


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that fail validation and return each with its first rejection reason."""
    warehouse = Warehouse.fresh(spark)
    jobs.quarantine_records(warehouse, read_table(spark, data_dir, "inbound_records"))
    return (
        warehouse.table(layouts.REJECTED_RECORDS)
        .read()
        .select("record_id", "kind", "reason", "bad_label")
    )


def commodity_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw commodity records into the catalog and return the full catalog."""
    warehouse = _create_warehouse_with_catalog(spark, data_dir)
    jobs.merge_commodity_records(
        warehouse, read_table(spark, data_dir, "inbound_records")
    )
    return warehouse.table(layouts.CATALOG).read().drop("fred_series_id")


def catalog_price_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    run_at: datetime = WEEKLY_RUN_AT,
) -> DataFrame:
    """Update each catalog entry's current price to its latest known price."""
    warehouse = _create_warehouse_with_catalog(spark, data_dir)
    status = jobs.refresh_catalog_prices(
        warehouse, read_table(spark, data_dir, "price_series"), as_of, run_at
    )
    return status.outputs["report"].rows.select(
        "code", "previous_price", "current_price", "price_date", "updated_at"
    )


def _load_conformed_records(
    spark: SparkSession, data_dir: str, record_type: str
) -> DataFrame:
    status = jobs.conform_records(
        Warehouse.fresh(spark),
        read_table(spark, data_dir, "inbound_records"),
        record_type,
    )
    return status.outputs["conformed"].rows


def _create_warehouse_with_catalog(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    jobs.import_catalog(warehouse, read_table(spark, data_dir, "energy_commodities"))
    return warehouse
