"""Data quality checks for price records: revisions, gaps, spikes and provider reconciliation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.domain import ALL, ELECTRICITY, MAIN_SOURCE
from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import (
    month_start,
    utc_date,
    weekdays_between,
    date_in_lookback,
)
from sparkspread.functions.numeric import TOLERANCE
from sparkspread.operators.catalog import get_energy_types, get_tracked_commodities
from sparkspread.operators.hot_keys import get_max_row_per_key
from sparkspread.operators.indicators import (
    ROLLING_OBSERVATIONS,
    date_ordered_window,
    daily_returns,
)
from sparkspread.operators.prices import (
    PRICE_KEY,
    price_rejection_reason,
    filter_valid_prices,
)
from sparkspread.operators.timelines import find_episodes, build_version_history

_QUOTE_KEY = ("commodity_code", "source", "price_date")


def build_revision_history(records: DataFrame) -> DataFrame:
    """Return every version of each provider's daily prices with its validity interval."""
    return build_version_history(
        filter_valid_prices(records), _QUOTE_KEY, "ingested_at", "price_value"
    )


def compute_defect_rates(records: DataFrame) -> DataFrame:
    """Compute the count and share of records that fail validation, by provider, ingestion month and reason."""
    counts = records.groupBy(
        "source",
        month_start(utc_date("ingested_at")).alias("month_start"),
        price_rejection_reason().alias("reason"),
    ).agg(F.count("*").alias("records"))
    total_records = F.sum("records").over(Window.partitionBy("source", "month_start"))
    return counts.withColumn("share", F.col("records") / total_records).filter(
        "reason IS NOT NULL"
    )


def compute_freshness(records: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Compute staleness and gaps per series, including catalog codes without prices and codes not in the catalog."""
    priced_days = (
        filter_valid_prices(records)
        .filter(F.col("price_date") <= as_of)
        .select(*PRICE_KEY)
        .distinct()
    )
    coverage = (
        priced_days.withColumn(
            "gap_days",
            F.datediff("price_date", F.lag("price_date").over(date_ordered_window())),
        )
        .groupBy("commodity_code")
        .agg(
            F.count("*").alias("priced_days"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("latest_date"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )
    catalog_codes = catalog.selectExpr("code AS commodity_code", "true AS in_catalog")
    return coverage.join(catalog_codes, "commodity_code", "full").select(
        "commodity_code",
        F.isnotnull("in_catalog").alias("in_catalog"),
        fill_null("priced_days", 0).alias("priced_days"),
        "first_date",
        "latest_date",
        F.datediff(F.lit(as_of), "latest_date").alias("days_stale"),
        "longest_gap_days",
    )


def find_price_gaps(
    records: DataFrame, catalog: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Find consecutive trading days in the lookback on which a tracked commodity has no main-provider price.

    Electricity trades every day; all other commodities trade on weekdays.
    """
    observed_dates = (
        filter_valid_prices(records)
        .filter(
            date_in_lookback("price_date", as_of, lookback_days)
            & (F.col("source") == MAIN_SOURCE)
        )
        .groupBy("commodity_code")
        .agg(F.collect_set("price_date").alias("priced_days"))
    )
    start_date = as_of - timedelta(days=lookback_days)
    all_days = F.sequence(F.lit(start_date), F.lit(as_of))
    weekdays = F.lit(weekdays_between(start_date, as_of))
    expected = (
        get_tracked_commodities(catalog)
        .join(get_energy_types(catalog), "commodity_code", "left")
        .join(observed_dates, "commodity_code", "left")
        .withColumn(
            "day",
            F.explode(
                F.when(F.col("energy_type") == ELECTRICITY, all_days).otherwise(
                    weekdays
                )
            ),
        )
    )
    is_missing = ~fill_null(F.array_contains("priced_days", F.col("day")), False)
    gaps = find_episodes(
        expected,
        ["commodity_code", "series_id"],
        "day",
        is_missing,
        {"missing_days": F.count("*")},
    )
    return gaps.drop("ended_on")


def reconcile_sources(records: DataFrame, main_source: str = MAIN_SOURCE) -> DataFrame:
    """Measure how often and by how much each secondary provider's final prices differ from the main provider's."""
    valid_prices = filter_valid_prices(records).select(
        *_QUOTE_KEY, "ingested_at", "price_value"
    )
    latest_quotes = get_max_row_per_key(
        valid_prices, _QUOTE_KEY, ("ingested_at", "price_value")
    )
    is_main = F.col("source") == main_source
    main_prices = latest_quotes.filter(is_main).selectExpr(
        *PRICE_KEY, "price_value AS main_price"
    )
    return (
        latest_quotes.filter(~is_main)
        .join(main_prices, list(PRICE_KEY), "left")
        .withColumn("difference", F.expr("abs(price_value - main_price)"))
        .groupBy("commodity_code", "source")
        .agg(
            F.count("main_price").alias("shared_days"),
            F.count_if(F.isnull("main_price")).alias("extra_days"),
            F.count_if(F.col("difference") > 0).alias("differing_days"),
            F.avg("difference").alias("mean_abs_diff"),
            F.max("difference").alias("max_abs_diff"),
        )
    )


def detect_spikes(
    daily: DataFrame, observations: int = ROLLING_OBSERVATIONS, threshold: float = 5.0
) -> DataFrame:
    """Find daily returns whose absolute z-score against the previous `observations` returns exceeds `threshold`."""
    preceding_window = date_ordered_window().rowsBetween(-observations, -1)
    returns_with_stats = daily_returns(daily).withColumns(
        {
            "has_history": F.row_number().over(date_ordered_window()) > observations,
            "mean": F.avg("daily_return_pct").over(preceding_window),
            "deviation": F.stddev_pop("daily_return_pct").over(preceding_window),
        }
    )
    z_score = F.try_divide(F.expr("daily_return_pct - mean"), "deviation")
    return (
        returns_with_stats.filter(
            F.col("has_history") & (F.col("deviation") >= TOLERANCE)
        )
        .select(*PRICE_KEY, "price_value", "daily_return_pct", z_score.alias("z_score"))
        .filter(F.abs("z_score") > threshold)
    )


def estimate_feed_coverage(records: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Count rows and estimate distinct codes and (code, date) pairs per provider, by month and overall.

    Theta sketches keep the smallest hashes seen, so estimates are unaffected by duplicates or row
    order. The default size has a standard error of 0.8%. The overall rows merge the monthly
    sketches, so the records are scanned only once.
    """
    price_key_hash = F.when(F.isnotnull("price_date"), F.xxhash64(*PRICE_KEY))
    monthly_sketches = records.groupBy(
        "source", month_start(utc_date("ingested_at")).alias("month_start")
    ).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(F.xxhash64("commodity_code"), log_sketch_size).alias(
            "codes"
        ),
        F.theta_sketch_agg(price_key_hash, log_sketch_size).alias("points"),
    )
    periods = F.array(F.expr("left(string(month_start), 7)"), F.lit(ALL))
    return (
        monthly_sketches.withColumn("month", F.explode(periods))
        .groupBy("source", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("codes", log_sketch_size)).alias(
                "code_estimate"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("points", log_sketch_size)).alias(
                "point_estimate"
            ),
        )
    )
