"""Analyses of the full daily price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.domain import CRUDE_OIL, DEFAULT_UNIT
from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import month_start
from sparkspread.functions.numeric import TOLERANCE, percent_change, round_half_away
from sparkspread.operators.catalog import with_catalog_details
from sparkspread.operators.indicators import (
    date_ordered_window,
    daily_returns,
    moving_mean,
)
from sparkspread.operators.prices import PRICE_KEY
from sparkspread.operators.quantiles import exact_median
from sparkspread.operators.timelines import find_episodes

GALLONS_PER_BARREL = 42
RISK_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_monthly_bars(daily: DataFrame) -> DataFrame:
    """Build monthly OHLC bars with the mean price and month-over-month return."""
    # Partition by code so the aggregation and window share one shuffle. Each code has at most one row per day.
    bars = (
        daily.repartition("commodity_code")
        .groupBy("commodity_code", month_start("price_date").alias("month_start"))
        .agg(
            F.min_by("price_value", "price_date").alias("open_price"),
            F.max("price_value").alias("high_price"),
            F.min("price_value").alias("low_price"),
            F.max_by("price_value", "price_date").alias("close_price"),
            F.avg("price_value").alias("mean_price"),
            F.count("*").alias("price_days"),
        )
    )
    month_window = Window.partitionBy("commodity_code").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_close = F.when(
        is_consecutive_month, F.lag("close_price").over(month_window)
    )
    return bars.withColumn("return_pct", percent_change("close_price", previous_close))


def forward_fill_weekdays(daily: DataFrame) -> DataFrame:
    """Forward-fill missing weekdays between each commodity's first and last dates, keeping all existing prices."""
    days_to_next = fill_null(
        F.datediff(F.lead("price_date").over(date_ordered_window()), "price_date"), 1
    )
    return (
        daily.withColumn("last_age", days_to_next - 1)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "last_age")))
        .selectExpr(
            "commodity_code",
            "date_add(price_date, age_days) AS price_date",
            "price_value",
            "age_days > 0 AS is_filled",
            "age_days",
        )
        .filter("NOT is_filled OR weekday(price_date) < 5")
    )


def compute_seasonal_profile(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the mean and exact median price index by energy type and calendar month.

    The index is the price as a percentage of the commodity's mean price. Only positive prices are used.
    """
    month_window = Window.partitionBy("commodity_code").orderBy("month")
    mean_price = F.avg("price_value").over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    indexed = (
        daily.filter("price_value > 0")
        .withColumn("month", F.month("price_date"))
        .select(
            "commodity_code",
            "month",
            (F.col("price_value") * 100 / mean_price).alias("price_index"),
            (~F.col("month").eqNullSafe(F.lag("month").over(month_window))).alias(
                "is_first_of_code"
            ),
        )
    )
    aggregates = {
        "mean_index": F.avg("price_index"),
        "price_count": F.count("*"),
        "code_count": F.count_if("is_first_of_code"),
    }
    group_keys = ["energy_type", "month"]
    return exact_median(
        with_catalog_details(indexed, catalog), group_keys, "price_index", **aggregates
    ).selectExpr(
        *group_keys, "mean_index", "median AS median_index", "price_count", "code_count"
    )


def compute_benchmark_sensitivity(
    daily: DataFrame, benchmark: str, min_pairs: int = 20
) -> DataFrame:
    """Compute the correlation and beta of each commodity's daily returns against the benchmark's."""
    returns = daily_returns(daily)
    is_benchmark = F.col("commodity_code") == benchmark
    # Safe to broadcast: at most one row per calendar day.
    benchmark_returns = F.broadcast(
        returns.filter(is_benchmark).selectExpr(
            "price_date", "daily_return_pct AS market"
        )
    )
    moments = (
        returns.filter(~is_benchmark)
        .join(benchmark_returns, "price_date")
        .groupBy("commodity_code")
        .agg(
            F.count("*").alias("pair_count"),
            F.covar_pop("daily_return_pct", "market").alias("covariance"),
            F.stddev_pop("daily_return_pct").alias("own_deviation"),
            F.stddev_pop("market").alias("market_deviation"),
        )
    )
    covariance = F.col("covariance")
    stddev = F.col("own_deviation")
    market_stddev = F.col("market_deviation")
    return moments.filter(F.col("pair_count") >= min_pairs).select(
        "commodity_code",
        "pair_count",
        F.when(
            F.least(stddev, market_stddev) >= TOLERANCE,
            covariance / (stddev * market_stddev),
        ).alias("correlation"),
        F.when(
            market_stddev >= TOLERANCE, covariance / (market_stddev * market_stddev)
        ).alias("beta"),
    )


def find_largest_moves(
    daily: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` price moves per energy type and day, ranked by absolute rounded return.

    Spark applies the rank limit within each task before the shuffle.
    """
    moves = daily_returns(daily).withColumn(
        "daily_return_pct", round_half_away("daily_return_pct")
    )
    rank_window = Window.partitionBy("price_date", "energy_type").orderBy(
        F.abs("daily_return_pct").desc(), "commodity_code"
    )
    return (
        with_catalog_details(moves, catalog)
        .withColumn("move_rank", F.row_number().over(rank_window))
        .filter(F.col("move_rank") <= top_n)
        .select(
            "price_date",
            "energy_type",
            "move_rank",
            "commodity_code",
            "price_value",
            "daily_return_pct",
        )
    )


def estimate_return_quantiles(
    daily: DataFrame, catalog: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate tail and median daily returns by energy type and month, with relative rank error up to 1/accuracy."""
    quantiles = F.percentile_approx(
        "daily_return_pct", list(RISK_QUANTILES.values()), accuracy
    )
    return (
        with_catalog_details(daily_returns(daily), catalog)
        .groupBy("energy_type", month_start("price_date").alias("month_start"))
        .agg(F.count("*").alias("return_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(RISK_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def find_drawdowns(
    daily: DataFrame, min_depth_pct: float = 10.0, spike_factor: float = 3.0
) -> DataFrame:
    """Find drawdowns of at least `min_depth_pct` from the running peak, using only positive prices.

    A misplaced decimal point would set a peak that is never reached again, so spikes are excluded.
    A price is a spike if it exceeds `spike_factor` times one of the next two prices and, unless it
    is the first, one of the previous two. `spikes_skipped` counts the days in a drawdown that
    directly follow an excluded spike.
    """
    prev_min, next_min = (
        F.min("price_value").over(date_ordered_window().rowsBetween(*frame))
        for frame in ((-2, -1), (1, 2))
    )
    is_spike = F.isnotnull(next_min) & (
        F.col("price_value") > spike_factor * F.greatest(prev_min, next_min)
    )
    prices_with_peak = (
        daily.filter("price_value > 0")
        .withColumn("is_spike", is_spike)
        .withColumn("follows_spike", F.lag("is_spike").over(date_ordered_window()))
        .filter("NOT is_spike")
        .withColumn("peak", F.max("price_value").over(date_ordered_window()))
    )
    aggregates = {
        "peak_price": F.max("peak"),
        "trough": F.min(F.struct("price_value", "price_date")),
        "spikes_skipped": F.count_if("follows_spike"),
    }
    return (
        find_episodes(
            prices_with_peak,
            ["commodity_code"],
            "price_date",
            F.expr("price_value < peak"),
            aggregates,
        )
        .withColumn(
            "depth_pct",
            round_half_away(-percent_change("trough.price_value", "peak_price")),
        )
        .filter(F.col("depth_pct") >= min_depth_pct)
        .selectExpr(
            "commodity_code",
            "start_date",
            "peak_price",
            "trough.price_date AS trough_date",
            "trough.price_value AS trough_price",
            "depth_pct",
            "ended_on AS recovered_on",
            "spikes_skipped",
        )
    )


def find_crossovers(
    daily: DataFrame, fast_period: int = 5, slow_period: int = 20
) -> DataFrame:
    """Find the days on which the fast moving average crosses above or below the slow one.

    The averages are compared unrounded, and days on which they are equal are ignored.
    """
    averages = {
        "fast_avg": moving_mean(fast_period),
        "slow_avg": moving_mean(slow_period),
    }
    spread = F.expr("fast_avg - slow_avg")
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumns(averages)
        .withColumn(
            "direction",
            F.when(spread > TOLERANCE, "up").when(spread < -TOLERANCE, "down"),
        )
        .withColumn(
            "last_direction",
            F.last("direction", ignorenulls=True).over(preceding_window),
        )
        .filter("direction != last_direction")
        .select(
            *PRICE_KEY,
            "direction",
            *(round_half_away(name).alias(name) for name in averages),
        )
    )


def compute_crack_spreads(
    daily: DataFrame, catalog: DataFrame, gasoline: str = "RBOB", distillate: str = "HO"
) -> DataFrame:
    """Compute the 3-2-1 crack spread for each crude grade priced per barrel, on days with all three prices.

    Assumes that three barrels of crude yield two of gasoline and one of distillate, both of which
    are priced per gallon.
    """
    code = F.col("commodity_code")
    gasoline_price, distillate_price = (
        F.max(F.when(code == product, F.col("price_value")))
        for product in (gasoline, distillate)
    )
    product_values = (
        daily.filter(code.isin(gasoline, distillate))
        .groupBy("price_date")
        .agg(
            ((2 * gasoline_price + distillate_price) * GALLONS_PER_BARREL / 3).alias(
                "product_value"
            )
        )
        .filter("product_value IS NOT NULL")
    )
    grades = catalog.filter(
        (F.col("energy_type") == CRUDE_OIL)
        & (fill_null("unit", DEFAULT_UNIT) == DEFAULT_UNIT)
    )
    return (
        daily.join(grades, code == F.col("code"), "left_semi")
        # Safe to broadcast: at most one row per calendar day.
        .join(F.broadcast(product_values), "price_date").selectExpr(
            *PRICE_KEY,
            "price_value AS crude_price",
            "product_value",
            "product_value - price_value AS margin",
        )
    )
