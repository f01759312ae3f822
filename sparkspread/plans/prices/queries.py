"""Price queries: loads, indicators, reports and data quality."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.domain import CRUDE_OIL, SUPPLEMENTARY_SOURCE
from sparkspread.functions.dates import timestamp_literal
from sparkspread.jobs import prices as jobs
from sparkspread.operators import (
    indicators,
    price_history,
    price_quality,
    price_reports,
    series_points,
    views,
)
from sparkspread.operators.catalog import with_catalog_details
from sparkspread.operators.feeds import parse_spot_points
from sparkspread.operators.point_in_time import get_point_in_time_prices
from sparkspread.operators.prices import (
    PRICE_KEY,
    get_boundary_prices,
    build_daily_history,
    fill_price_gaps,
)
from sparkspread.plans.defaults import BACKFILL_END, REPORT_DATE
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import read_table


def price_table_load(
    spark: SparkSession, data_dir: str, backfill_end: datetime = BACKFILL_END
) -> DataFrame:
    """Land the price records as JSON Lines and upsert them by commodity and date, backfill first."""
    warehouse = Warehouse.fresh(spark)
    records_df = _read_price_records(spark, data_dir)
    is_backfill = F.col("ingested_at") < timestamp_literal(backfill_end)
    for load_type, condition in (
        ("backfill", is_backfill),
        ("increment", ~is_backfill),
    ):
        raw_output = warehouse.save(
            f"raw/prices/{load_type}",
            records_df.filter(condition),
            "json",
            gzipped=True,
        )
        jobs.load_price_jsonl(warehouse, raw_output.path)
    return warehouse.table(layouts.PRICES).read()


def supplementary_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price table and fill missing dates from the supplementary provider."""
    warehouse = Warehouse.fresh(spark)
    records_df = _read_price_records(spark, data_dir)
    provider_payloads_df, supplementary_payloads_df = (
        read_table(spark, data_dir, name)
        for name in ("provider_payloads", "supplementary_payloads")
    )
    jobs.load_prices(
        warehouse, records_df.filter(~F.col("source").eqNullSafe(SUPPLEMENTARY_SOURCE))
    )
    jobs.load_supplementary_prices(
        warehouse,
        provider_payloads_df.unionByName(supplementary_payloads_df),
        _read_catalog(spark, data_dir),
        records_df,
    )
    primary_df, supplementary_df = (
        warehouse.table(layout).read()
        for layout in (layouts.PRICES, layouts.SUPPLEMENTARY_PRICES)
    )
    return fill_price_gaps(primary_df, supplementary_df)


def append_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price points, then append newly fetched ones without rewriting existing data."""
    warehouse = Warehouse.fresh(spark)
    jobs.append_points(warehouse, read_table(spark, data_dir, "price_points"))
    jobs.append_points(
        warehouse, parse_spot_points(read_table(spark, data_dir, "provider_payloads"))
    )
    return warehouse.table(layouts.PRICE_POINTS).read()


def price_stats_job(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write a report of 30-day price statistics for each tracked commodity."""
    status = jobs.report_price_statistics(
        Warehouse.fresh(spark),
        _read_price_records(spark, data_dir),
        _read_catalog(spark, data_dir),
        as_of,
    )
    return status.outputs["report"].rows


def price_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare all commodities by latest price, 30-day level, variation and returns; also a SQL view."""
    dashboard_df = price_reports.build_dashboard(
        _read_price_records(spark, data_dir), _read_catalog(spark, data_dir), as_of
    )
    return views.register_temp_view(dashboard_df, views.DASHBOARD_VIEW)


def lookback_price_detail(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the daily detail rows for the dashboard's lookback window."""
    return price_reports.build_lookback_detail(
        _read_price_records(spark, data_dir), as_of
    )


def latest_prices(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each commodity's latest price and its earliest in the last 35 days, with catalog details."""
    prices_df = get_boundary_prices(_read_price_records(spark, data_dir), as_of)
    return with_catalog_details(prices_df, _read_catalog(spark, data_dir)).select(
        "commodity_code",
        "commodity_name",
        "energy_type",
        "unit",
        *prices_df.columns[1:],
    )


def price_spread(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the daily spread of each crude grade against Brent over the last 30 days."""
    return price_reports.compute_benchmark_spreads(
        _read_price_records(spark, data_dir),
        _read_catalog(spark, data_dir),
        CRUDE_OIL,
        "BRENT",
        as_of,
    )


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-observation return for each commodity and price date."""
    return indicators.with_period_return(_read_daily_prices(spark, data_dir)).drop(
        "ingested_at"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized 20-observation volatility for each commodity and price date."""
    return indicators.with_volatility(_read_daily_prices(spark, data_dir)).select(
        *PRICE_KEY, "volatility_pct"
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-observation moving average for each commodity and price date."""
    return indicators.with_moving_average(_read_daily_prices(spark, data_dir)).drop(
        "ingested_at"
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly open, high, low, close and return for each commodity."""
    return price_history.build_monthly_bars(_read_daily_prices(spark, data_dir))


def price_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each commodity's prices over missing weekdays."""
    return price_history.forward_fill_weekdays(_read_daily_prices(spark, data_dir))


def seasonal_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price seasonality by energy type and calendar month."""
    return price_history.compute_seasonal_profile(
        _read_daily_prices(spark, data_dir), _read_catalog(spark, data_dir)
    )


def benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's correlation with and sensitivity to WTI."""
    return price_history.compute_benchmark_sensitivity(
        _read_daily_prices(spark, data_dir), "WTI"
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest price moves per energy type and day."""
    return price_history.find_largest_moves(
        _read_daily_prices(spark, data_dir), _read_catalog(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail and median daily returns by energy type and month, for risk limits."""
    return price_history.estimate_return_quantiles(
        _read_daily_prices(spark, data_dir), _read_catalog(spark, data_dir)
    )


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commodity's drawdowns of 10% or more, with their trough and recovery."""
    return price_history.find_drawdowns(_read_daily_prices(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 5- and 20-observation moving averages, which indicate trend reversals."""
    return price_history.find_crossovers(_read_daily_prices(spark, data_dir))


def crack_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily margin from refining each crude grade into gasoline and heating oil."""
    return price_history.compute_crack_spreads(
        _read_daily_prices(spark, data_dir), _read_catalog(spark, data_dir)
    )


def price_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid price records by provider, month and reason."""
    return price_quality.compute_defect_rates(_read_price_records(spark, data_dir))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily price published by a provider."""
    return price_quality.build_revision_history(_read_price_records(spark, data_dir))


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time price for each scoring request, along with its final revised value."""
    return get_point_in_time_prices(
        read_table(spark, data_dir, "market_inputs"),
        _read_price_records(spark, data_dir),
    )


def series_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find commodities with stale, incomplete or missing prices, or with no catalog entry."""
    return price_quality.compute_freshness(
        _read_price_records(spark, data_dir), _read_catalog(spark, data_dir), as_of
    )


def price_refetch_plan(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the series and date ranges to refetch to fill gaps in the last 30 days."""
    return price_quality.find_price_gaps(
        _read_price_records(spark, data_dir), _read_catalog(spark, data_dir), as_of
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each secondary provider's prices against the primary provider's."""
    return price_quality.reconcile_sources(_read_price_records(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier moves relative to a commodity's recent volatility, indicating market shocks or bad data."""
    return price_quality.detect_spikes(_read_daily_prices(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct code and price counts per provider to measure overlap between fetches."""
    return price_quality.estimate_feed_coverage(_read_price_records(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per named price series."""
    return series_points.summarize_series(read_table(spark, data_dir, "price_points"))


def volume_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted price per commodity and day across its daily series."""
    return series_points.compute_volume_weighted_prices(
        read_table(spark, data_dir, "price_points")
    )


def _read_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_series")


def _read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_history(_read_price_records(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_commodities")
