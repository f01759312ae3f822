"""Weekly supply and demand balances."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.domain import BALANCE_MEASURES
from sparkspread.functions.balances import (
    COVER_THRESHOLD_DAYS,
    drawdown_risk,
    implied_balance,
    stock_cover_days,
)
from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import timestamp_literal, date_in_lookback
from sparkspread.functions.numeric import finite_or_null, round_half_away
from sparkspread.operators.catalog import with_catalog_details
from sparkspread.operators.hot_keys import get_max_row_per_key
from sparkspread.operators.timelines import find_episodes

BALANCE_KEY = ("commodity_code", "date")

# Balances older than this are considered stale.
MAX_BALANCE_AGE_DAYS = 28


def weekly_balances(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the latest revision per commodity and date, replacing non-finite measures with null.

    Pass `columns` to prune all other columns from the scan and the shuffle.
    """
    order_columns = ("reported_at", "report_id")
    projected = (
        reports.select(*BALANCE_KEY, *order_columns, *columns) if columns else reports
    )
    latest = get_max_row_per_key(
        projected.filter("date IS NOT NULL"), BALANCE_KEY, order_columns
    )
    return latest.withColumns(
        {
            name: finite_or_null(name)
            for name in BALANCE_MEASURES
            if name in latest.columns
        }
    )


def get_latest_balances(reports: DataFrame, as_of: date, *columns: str) -> DataFrame:
    """Return each commodity's latest balance up to `as_of`, excluding stale balances."""
    recent_reports = reports.filter(
        date_in_lookback("date", as_of, MAX_BALANCE_AGE_DAYS)
    )
    return get_max_row_per_key(
        weekly_balances(recent_reports, *columns), ["commodity_code"], ["date"]
    )


def build_recent_balance_report(
    reports: DataFrame, run_at: datetime, weeks: int = 52
) -> DataFrame:
    """Return each commodity's latest weeks with unrounded balance and stock cover (0 if there is no demand)."""
    recency_window = Window.partitionBy("commodity_code").orderBy(F.desc("date"))
    return (
        weekly_balances(reports)
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= weeks)
        .select(
            "commodity_code",
            "period",
            "date",
            *BALANCE_MEASURES,
            implied_balance().alias("implied_balance_mbd"),
            stock_cover_days(without_demand=0.0).alias("inventory_coverage_days"),
        )
        .withColumns(
            {
                "drawdown_risk": drawdown_risk("inventory_coverage_days"),
                "computed_at": timestamp_literal(run_at),
            }
        )
    )


def compute_fundamentals(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute weekly stock cover, drawdown risk and the balance's deviation from its prior four-week mean.

    Inventory with no demand is rated 'Comfortable' here, as it would never run out. The mean
    defaults to 0 when there are no prior weeks, so the first week's deviation equals its balance.
    """
    prior_four_weeks = (
        Window.partitionBy("commodity_code")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-28, -1)
    )
    balances = (
        weekly_balances(reports)
        .withColumns(
            {"implied_balance_mbd": implied_balance(), "cover": stock_cover_days()}
        )
        .withColumn(
            "recent_mean",
            fill_null(F.avg("implied_balance_mbd").over(prior_four_weeks), 0.0),
        )
    )
    return (
        with_catalog_details(balances, catalog)
        .select(
            "commodity_code",
            "commodity_name",
            "period",
            "date",
            "production_mbd",
            "consumption_mbd",
            "imports_mbd",
            "exports_mbd",
            "implied_balance_mbd",
            "inventory_mmbl",
            "inventory_change_mmbl",
            round_half_away(stock_cover_days(without_demand=0.0), 1).alias(
                "inventory_coverage_days"
            ),
            drawdown_risk("cover").alias("drawdown_risk"),
            "spare_capacity_mbd",
            "utilization_pct",
            round_half_away(F.expr("implied_balance_mbd - recent_mean")).alias(
                "balance_vs_4w_avg_mbd"
            ),
        )
        .orderBy("commodity_code", F.desc("date"))
    )


def find_low_cover_episodes(reports: DataFrame) -> DataFrame:
    """Find episodes of Low or Critical stock cover. Weeks with unknown cover neither end nor extend an episode."""
    cover_days = F.col("cover")
    weekly_cover = (
        weekly_balances(reports, "inventory_mmbl", "consumption_mbd")
        .withColumn("cover", stock_cover_days())
        .filter(cover_days.isNotNull())
    )
    aggregations = {
        "weeks": F.count("*"),
        "critical_weeks": F.count_if(cover_days < COVER_THRESHOLD_DAYS["Critical"]),
        "min_cover_days": F.min(cover_days),
    }
    episodes = find_episodes(
        weekly_cover,
        ["commodity_code"],
        "date",
        cover_days < COVER_THRESHOLD_DAYS["Low"],
        aggregations,
    )
    return episodes.selectExpr(
        "commodity_code",
        "start_date",
        "end_date",
        *aggregations,
        "ended_on AS recovered_on",
    )


def compare_inventory_to_seasonal_range(
    reports: DataFrame, years: int = 5
) -> DataFrame:
    """Compare each week's inventory with the range for the same ISO week over the previous `years` years."""
    seasonal_window = (
        Window.partitionBy("commodity_code", F.weekofyear("date"))
        .orderBy(F.expr("extract(YEAROFWEEK FROM date)"))
        .rangeBetween(-years, -1)
    )
    agg_funcs = {
        "peer_count": F.count,
        "norm_mmbl": F.avg,
        "low_mmbl": F.min,
        "high_mmbl": F.max,
    }
    inventory = F.col("inventory_mmbl")
    position = (
        F.when(inventory < F.col("low_mmbl"), "below")
        .when(inventory > F.col("high_mmbl"), "above")
        .when(F.col("peer_count") > 0, "within")
    )
    return (
        weekly_balances(reports, "inventory_mmbl")
        .filter(inventory.isNotNull())
        .select(
            *BALANCE_KEY,
            inventory,
            *(
                func(inventory).over(seasonal_window).alias(name)
                for name, func in agg_funcs.items()
            ),
        )
        .withColumn("position", position)
    )


def reconcile_inventory(reports: DataFrame) -> DataFrame:
    """Reconcile each week's reported inventory change with the observed week-over-week change.

    Reports 6 to 8 days apart count as consecutive, since closing days vary. The observed change
    is null if the weeks are not consecutive or either inventory value is missing.
    """
    commodity_window = Window.partitionBy("commodity_code").orderBy("date")
    is_consecutive_week = F.datediff(
        "date", F.lag("date").over(commodity_window)
    ).between(6, 8)
    observed_change = F.when(
        is_consecutive_week,
        F.col("inventory_mmbl") - F.lag("inventory_mmbl").over(commodity_window),
    )
    balances = weekly_balances(
        reports, "inventory_mmbl", "inventory_change_mmbl"
    ).withColumn("observed", observed_change)
    return balances.select(
        *BALANCE_KEY,
        F.col("inventory_change_mmbl").alias("stated_change_mmbl"),
        round_half_away("observed").alias("observed_change_mmbl"),
        round_half_away(F.expr("observed - inventory_change_mmbl")).alias(
            "unexplained_mmbl"
        ),
    )


def compute_revision_impact(reports: DataFrame) -> DataFrame:
    """Compute the change in implied balance and the first and final drawdown risk for each revised week."""
    revision = F.struct(
        "reported_at",
        "report_id",
        implied_balance().alias("balance"),
        drawdown_risk(stock_cover_days(without_demand=0.0)).alias("risk"),
    )
    return (
        reports.filter("date IS NOT NULL")
        .withColumns({name: finite_or_null(name) for name in BALANCE_MEASURES})
        .groupBy(*BALANCE_KEY)
        .agg(F.min(revision).alias("first"), F.max(revision).alias("final"))
        .filter("first.report_id != final.report_id")
        .selectExpr(
            *BALANCE_KEY,
            "first.reported_at AS first_reported_at",
            "final.reported_at AS final_reported_at",
            "final.balance - first.balance AS balance_change_mbd",
            "first.risk AS first_risk",
            "final.risk AS final_risk",
        )
    )
