"""Price reports over a lookback window, from `as_of` minus `days` to `as_of` inclusive.

The lookback filter is applied first, so it is pushed down to the scan and earlier prices are
never used as the base of a return.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import date_in_lookback
from sparkspread.functions.numeric import percent_change, round_half_away
from sparkspread.operators.catalog import (
    get_energy_types,
    filter_by_codes,
    get_tracked_commodities,
    with_catalog_details,
)
from sparkspread.operators.prices import PRICE_KEY, daily_prices, filter_valid_prices

LOOKBACK_DAYS = 30

# About one trading month.
MONTH_OBSERVATIONS = 20


def build_lookback_detail(
    records: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each daily price in the lookback with its recency rank, returns, and the window's mean and stddev."""
    recency_window = Window.partitionBy("commodity_code").orderBy(F.desc("price_date"))
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = {
        "daily_return_pct": percent_change(
            "price_value", F.lead("price_value").over(recency_window)
        ),
        "return_20_obs_pct": percent_change(
            "price_value",
            F.lead("price_value", MONTH_OBSERVATIONS).over(recency_window),
        ),
        "window_mean": F.avg("price_value").over(full_window),
        "window_stddev": F.stddev_samp("price_value").over(full_window),
    }
    return (
        _rank_prices_by_recency(records, as_of, days)
        .withColumns(metrics)
        .select(
            *PRICE_KEY,
            "price_value",
            "recency_rank",
            *(round_half_away(name).alias(name) for name in metrics),
        )
    )


def build_dashboard(records: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return each commodity's latest price, 30-day average, variation and returns, highest price first.

    Returns are computed only for commodities priced on the latest market date, so that a stale
    series does not appear to be moving.
    """
    market_date = (
        filter_valid_prices(_filter_to_lookback(records, as_of, LOOKBACK_DAYS))
        .agg(F.max("price_date"))
        .scalar()
    )
    stats = _compute_lookback_statistics(
        records, as_of, LOOKBACK_DAYS, base_rank=MONTH_OBSERVATIONS + 1
    )
    variation_pct = F.when(fill_null("deviation", 0.0) == 0, 0.0).otherwise(
        F.try_divide("deviation", "mean") * 100
    )
    return (
        with_catalog_details(stats, catalog)
        .withColumn(
            "fresh_price",
            F.when(F.col("latest_date") == market_date, F.col("latest_price")),
        )
        .select(
            "commodity_code",
            "commodity_name",
            "energy_type",
            "latest_price",
            "unit",
            round_half_away("mean").alias("avg_price_30d"),
            round_half_away("deviation").alias("std_dev_30d"),
            round_half_away(variation_pct).alias("coefficient_of_variation_pct"),
            round_half_away(percent_change("fresh_price", "previous_price")).alias(
                "daily_return_pct"
            ),
            round_half_away(percent_change("fresh_price", "base_price")).alias(
                "return_20d_pct"
            ),
            "latest_date",
        )
        .orderBy(F.desc("latest_price"), "commodity_code")
    )


def compute_price_statistics(
    records: DataFrame,
    catalog: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Compute price statistics for each requested, tracked commodity. Three column names include `days`.

    price_<days>_days_ago is the `days`-th most recent price in the lookback window, so it is null
    for a series that is priced on weekdays only.
    """
    stats = _compute_lookback_statistics(
        filter_by_codes(records, codes), as_of, days, base_rank=days
    )
    return stats.join(get_tracked_commodities(catalog, codes), "commodity_code").select(
        "commodity_code",
        "commodity_name",
        F.lit(as_of).alias("analysis_date"),
        "latest_price",
        F.col("base_price").alias(f"price_{days}_days_ago"),
        round_half_away("mean").alias(f"avg_price_{days}d"),
        round_half_away("deviation").alias(f"std_dev_{days}d"),
        round_half_away(percent_change("latest_price", "previous_price")).alias(
            "daily_return_pct"
        ),
    )


def compute_benchmark_spreads(
    records: DataFrame,
    catalog: DataFrame,
    energy_type: str,
    benchmark: str,
    as_of: date,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the spread over the benchmark for each commodity of an energy type, on dates when both are priced."""
    daily_df = daily_prices(_filter_to_lookback(records, as_of, days))
    is_benchmark = F.col("commodity_code") == benchmark
    peer_commodities = get_energy_types(catalog).filter(
        (F.col("energy_type") == energy_type) & ~is_benchmark
    )
    # Safe to broadcast: at most one row per day in the lookback window.
    benchmark_prices = F.broadcast(
        daily_df.filter(is_benchmark).selectExpr(
            "price_date", "price_value AS benchmark_price"
        )
    )
    return (
        daily_df.join(peer_commodities, "commodity_code", "left_semi")
        .join(benchmark_prices, "price_date")
        .selectExpr(
            *PRICE_KEY,
            "price_value",
            "benchmark_price",
            "price_value - benchmark_price AS spread",
        )
    )


def _filter_to_lookback(records: DataFrame, as_of: date, days: int) -> DataFrame:
    return records.filter(date_in_lookback("price_date", as_of, days))


def _rank_prices_by_recency(records: DataFrame, as_of: date, days: int) -> DataFrame:
    recency_window = Window.partitionBy("commodity_code").orderBy(F.desc("price_date"))
    return daily_prices(_filter_to_lookback(records, as_of, days)).withColumn(
        "recency_rank", F.row_number().over(recency_window)
    )


def _compute_lookback_statistics(
    records: DataFrame, as_of: date, days: int, base_rank: int
) -> DataFrame:
    ranks = {"latest_price": 1, "previous_price": 2, "base_price": base_rank}
    rank = F.col("recency_rank")
    price = F.col("price_value")
    return (
        _rank_prices_by_recency(records, as_of, days)
        .groupBy("commodity_code")
        .agg(
            F.max("price_date").alias("latest_date"),
            F.avg(price).alias("mean"),
            F.stddev_samp(price).alias("deviation"),
            *(
                F.max(F.when(rank == target_rank, price)).alias(name)
                for name, target_rank in ranks.items()
            ),
        )
    )
