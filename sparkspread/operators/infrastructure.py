"""Reports on pipeline and refinery disruptions and the resulting offline capacity."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread import domain
from sparkspread.functions.assets import refinery_throughput, refinery_unused_capacity
from sparkspread.functions.columns import is_filled, fill_null
from sparkspread.functions.dates import timestamp_literal
from sparkspread.functions.numeric import round_half_away
from sparkspread.operators.assets import (
    ASSET_KEY,
    union_asset_reports,
    get_current_state,
    normalize_pipe_snapshots,
    normalize_refinery_snapshots,
    weekly_state,
)
from sparkspread.operators.balances import get_latest_balances
from sparkspread.operators.catalog import get_energy_types
from sparkspread.operators.hot_keys import skew_join
from sparkspread.operators.point_in_time import with_price_move
from sparkspread.operators.prices import build_daily_history
from sparkspread.operators.timelines import find_episodes

# Asset columns required to build a disruption summary.
SUMMARY_INPUT_COLUMNS = ("commodity", "status", "is_disrupted", "capacity_offline_bpd")

_PREVIOUS_WEEK_SPAN = (-7, -1)
_CURRENT_WEEK_SPAN = (0, 6)


def pipe_report(
    pipes: DataFrame, run_at: datetime, commodity: str = domain.CRUDE_OIL
) -> DataFrame:
    """Return current pipelines for a commodity (or 'All'), disrupted first, then by descending utilization."""
    columns = (
        "name",
        "commodity",
        "origin",
        "destination",
        "capacity_bpd",
        "current_flow_bpd",
        "utilization_pct",
        "status",
        "is_disrupted",
        "length_miles",
    )
    return (
        get_current_state(normalize_pipe_snapshots(pipes), columns)
        .filter(_matches_commodity(commodity))
        .select(
            F.col("asset_id").alias("pipeline_id"),
            *columns,
            timestamp_literal(run_at).alias("computed_at"),
        )
        .orderBy(F.desc("is_disrupted"), F.desc("utilization_pct"), "pipeline_id")
    )


def refinery_report(refineries: DataFrame, run_at: datetime) -> DataFrame:
    """Return each refinery with throughput derived from its utilization, largest outage first."""
    refinery_cols = ("name", "region", "country", "capacity_bpd", "utilization_pct")
    status_cols = ("status", "crude_type", "estimated_offline_bpd")
    return (
        get_current_state(
            normalize_refinery_snapshots(refineries), (*refinery_cols, *status_cols)
        )
        .withColumn("throughput_bpd", round_half_away(refinery_throughput(), 0))
        .select(
            F.col("asset_id").alias("refinery_id"),
            *refinery_cols,
            "throughput_bpd",
            refinery_unused_capacity().alias("offline_bpd"),
            *status_cols,
            timestamp_literal(run_at).alias("computed_at"),
        )
        .orderBy(F.desc("estimated_offline_bpd"), "refinery_id")
    )


def build_disruption_monitor(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Return the current state of each asset, disrupted first, then by descending offline capacity."""
    columns = (
        "asset_name",
        "commodity",
        "origin",
        "destination",
        "capacity_bpd",
        "current_flow_bpd",
        "utilization_pct",
        "status",
        "is_disrupted",
        "estimated_offline_bpd",
        "region",
        "country",
        "crude_type",
        "length_miles",
        "capacity_offline_bpd",
    )
    return (
        get_current_state(
            union_asset_reports(pipes, refineries).withColumnRenamed(
                "name", "asset_name"
            ),
            columns,
        )
        .select(*ASSET_KEY, *columns)
        .orderBy(F.desc("is_disrupted"), F.desc("estimated_offline_bpd"), *ASSET_KEY)
    )


def build_current_summary(
    pipes: DataFrame, refineries: DataFrame, run_at: datetime, commodity: str
) -> DataFrame:
    """Return a single row of current disruption totals, even if there are no assets."""
    return get_current_state(
        union_asset_reports(pipes, refineries), SUMMARY_INPUT_COLUMNS
    ).agg(
        F.lit(commodity).alias("commodity"),
        timestamp_literal(run_at).alias("computed_at"),
        *_summary_aggregates(commodity),
    )


def build_weekly_summary(weekly: DataFrame, commodity: str) -> DataFrame:
    """Return disruption totals by snapshot date, given one row of SUMMARY_INPUT_COLUMNS per asset and week."""
    totals = weekly.groupBy("snapshot_date").agg(*_summary_aggregates(commodity))
    return totals.withColumn("commodity", F.lit(commodity))


def _summary_aggregates(commodity: str) -> list[Column]:
    """Return the summary aggregate expressions. The commodity filter applies to pipelines, not refineries."""
    status = F.col("status")
    is_disrupted = F.col("is_disrupted")
    is_matching_pipe = _is_pipe() & _matches_commodity(commodity)
    is_refinery = ~_is_pipe()
    return [
        F.count_if(is_matching_pipe & is_disrupted).alias("disrupted_pipelines"),
        F.count_if(is_matching_pipe & (status == domain.PIPE_RUNNING)).alias(
            "operational_pipelines"
        ),
        F.sum(F.when(is_refinery & is_disrupted, F.col("capacity_offline_bpd"))).alias(
            "total_refinery_offline_bpd"
        ),
        F.count_if(is_refinery & (status == domain.REFINERY_RUNNING)).alias(
            "operating_refineries"
        ),
    ]


def outages(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Group each asset's consecutive disrupted snapshots into outages, with their peak offline capacity."""
    weekly = weekly_state(
        union_asset_reports(pipes, refineries),
        ("is_disrupted", "estimated_offline_bpd"),
    )
    aggregates = {
        "snapshots": F.count("*"),
        "peak_offline_bpd": F.max("estimated_offline_bpd"),
    }
    return find_episodes(
        weekly, ASSET_KEY, "snapshot_date", F.col("is_disrupted"), aggregates
    ).selectExpr(
        *ASSET_KEY,
        "start_date",
        "end_date",
        "snapshots",
        "ended_on AS restored_on",
        "peak_offline_bpd",
    )


def compute_reliability(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Compute each asset's availability (share of undisrupted snapshots), outage count and mean time to restore."""
    asset_window = Window.partitionBy(*ASSET_KEY).orderBy("snapshot_date")
    is_disrupted = F.col("is_disrupted")
    was_disrupted = F.col("was_disrupted")
    return (
        weekly_state(union_asset_reports(pipes, refineries), ["is_disrupted"])
        .withColumn(
            "was_disrupted", fill_null(F.lag(is_disrupted).over(asset_window), False)
        )
        .withColumn(
            "went_out_on", F.when(is_disrupted & ~was_disrupted, F.col("snapshot_date"))
        )
        .withColumn(
            "days_since_outage",
            F.datediff("snapshot_date", F.max("went_out_on").over(asset_window)),
        )
        .groupBy(*ASSET_KEY)
        .agg(
            F.count("*").alias("snapshots"),
            F.avg((~is_disrupted).cast("int")).alias("availability"),
            F.count("went_out_on").alias("outages"),
            F.avg(
                F.when(was_disrupted & ~is_disrupted, F.col("days_since_outage"))
            ).alias("mean_days_to_restore"),
            F.max("went_out_on").alias("last_outage_on"),
        )
    )


def roll_up_refinery_capacity(refineries: DataFrame) -> DataFrame:
    """Aggregate weekly refinery capacity and outages by country, by region and in total."""
    geo_cols = ["region", "country"]
    weekly = weekly_state(
        normalize_refinery_snapshots(refineries),
        (*geo_cols, "is_disrupted", "capacity_bpd", "estimated_offline_bpd"),
    ).fillna(
        {
            "region": domain.UNKNOWN,
            "country": domain.UNKNOWN,
            "capacity_bpd": 0.0,
            "estimated_offline_bpd": 0.0,
        }
    )
    grouping_sets = [
        ["snapshot_date", *geo_cols],
        ["snapshot_date", "region"],
        ["snapshot_date"],
    ]
    aggregates = {
        "refineries": F.count("*"),
        "disrupted": F.count_if("is_disrupted"),
        "capacity_bpd": F.sum("capacity_bpd"),
        "estimated_offline_bpd": F.sum("estimated_offline_bpd"),
    }
    level = (
        F.when(F.isnull("region"), "total")
        .when(F.isnull("country"), "region")
        .otherwise("country")
    )
    return (
        weekly.groupingSets(grouping_sets, "snapshot_date", *geo_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("snapshot_date", level.alias("level"), *geo_cols, *aggregates)
        .fillna(domain.ALL, geo_cols)
        .withColumn(
            "offline_pct",
            F.expr("try_divide(100 * estimated_offline_bpd, capacity_bpd)"),
        )
    )


def compute_country_exposure(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Compute current offline capacity by country. A pipeline counts in full for every country it crosses."""
    countries = F.array_distinct(
        F.when(_is_pipe(), F.col("countries_crossed")).otherwise(F.array("country"))
    )
    assets = union_asset_reports(pipes, refineries).withColumn("countries", countries)
    is_pipe = _is_pipe()
    return (
        get_current_state(
            assets, ("countries", "capacity_bpd", "estimated_offline_bpd")
        )
        .withColumn("country", F.explode("countries"))
        .filter(is_filled("country"))
        .groupBy("country")
        .agg(
            F.count_if(is_pipe).alias("pipes"),
            F.count_if(~is_pipe).alias("refineries"),
            _sum_or_zero(F.when(is_pipe, F.col("capacity_bpd"))).alias(
                "pipe_capacity_bpd"
            ),
            _sum_or_zero(F.when(is_pipe, F.col("estimated_offline_bpd"))).alias(
                "pipe_offline_bpd"
            ),
            _sum_or_zero(F.when(~is_pipe, F.col("estimated_offline_bpd"))).alias(
                "refinery_offline_bpd"
            ),
        )
    )


def compare_outages_to_spare_capacity(
    pipes: DataFrame,
    refineries: DataFrame,
    reports: DataFrame,
    catalog: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute offline capacity and the spare-to-offline capacity ratio for each energy type as of a date."""
    snapshots_as_of = union_asset_reports(pipes, refineries).filter(
        F.col("snapshot_date") <= as_of
    )
    offline_capacity = (
        get_current_state(
            snapshots_as_of, ("commodity", "is_disrupted", "estimated_offline_bpd")
        )
        .filter("is_disrupted AND commodity IS NOT NULL")
        .groupBy(F.col("commodity").alias("energy_type"))
        .agg(
            F.count("*").alias("disrupted_assets"),
            _sum_or_zero(F.col("estimated_offline_bpd")).alias("offline_bpd"),
        )
    )
    spare_mbd = F.col("spare_capacity_mbd")
    spare_capacity = (
        get_latest_balances(reports, as_of, "spare_capacity_mbd")
        .join(get_energy_types(catalog), "commodity_code")
        .groupBy("energy_type")
        .agg(
            F.count(spare_mbd).alias("reporting_codes"),
            (F.sum(spare_mbd) * 1e6).alias("spare_bpd"),
        )
    )
    return (
        offline_capacity.join(spare_capacity, "energy_type", "left")
        .fillna({"reporting_codes": 0})
        .withColumn(
            "cover_ratio",
            F.when(F.col("offline_bpd") > 0, F.expr("spare_bpd / offline_bpd")),
        )
    )


def compare_outages_to_prices(
    pipes: DataFrame, records: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return weekly pipeline outages and the mean week-over-week price change for each energy type."""
    week_keys = ["snapshot_date", "energy_type"]
    weekly_outages = (
        weekly_state(
            normalize_pipe_snapshots(pipes),
            ("commodity", "is_disrupted", "estimated_offline_bpd"),
        )
        .filter("commodity IS NOT NULL")
        .groupBy("snapshot_date", F.col("commodity").alias("energy_type"))
        .agg(
            F.count_if("is_disrupted").alias("disrupted_pipes"),
            _sum_or_zero(F.col("estimated_offline_bpd")).alias("offline_bpd"),
        )
    )
    # One row per energy type; the collected set is bounded by the number of calendar days.
    snapshot_dates = pipes.groupBy(F.col("commodity").alias("energy_type")).agg(
        F.collect_set("snapshot_date").alias("dates")
    )
    lookups = skew_join(
        get_energy_types(catalog), snapshot_dates, ["energy_type"], "inner"
    ).select("commodity_code", "energy_type", F.explode("dates").alias("snapshot_date"))
    min_price_date = pipes.agg(
        F.date_add(F.min("snapshot_date"), _PREVIOUS_WEEK_SPAN[0])
    ).scalar()
    daily = build_daily_history(records.filter(F.col("price_date") >= min_price_date))
    price_moves = (
        with_price_move(
            lookups,
            F.col("snapshot_date"),
            daily,
            _PREVIOUS_WEEK_SPAN,
            _CURRENT_WEEK_SPAN,
        )
        .groupBy(*week_keys)
        .agg(
            F.count("move_pct").alias("priced_codes"),
            F.avg("move_pct").alias("mean_move_pct"),
        )
    )
    return weekly_outages.join(price_moves, week_keys, "left").fillna(
        {"priced_codes": 0}
    )


def _is_pipe() -> Column:
    return F.col("asset_type") == domain.PIPE


def _matches_commodity(commodity: str) -> Column:
    return F.lit(True) if commodity == domain.ALL else F.col("commodity") == commodity


def _sum_or_zero(column: Column) -> Column:
    return fill_null(F.sum(column), 0.0)
