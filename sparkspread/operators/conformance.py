"""Add IDs and derived measures to raw records that passed validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import BALANCE_MEASURES, SCORES
from sparkspread.functions import assets, identifiers
from sparkspread.functions.balances import (
    drawdown_risk,
    implied_balance,
    stock_cover_days,
)
from sparkspread.functions.dates import parse_utc_time
from sparkspread.functions.identifiers import coalesce_id
from sparkspread.functions.numeric import round_half_away
from sparkspread.functions.scores import composite_score, signal_rating
from sparkspread.operators.hot_keys import get_max_row_per_key


def build_catalog_updates(commodities: DataFrame) -> DataFrame:
    """Convert the latest record per code to a catalog entry, using `received_at` as `updated_at`."""
    return get_max_row_per_key(
        commodities, ["code"], ("received_at", "record_id")
    ).select(
        coalesce_id("commodity_id", identifiers.commodity_id("code")).alias(
            "commodity_id"
        ),
        "code",
        "name",
        "energy_type",
        "current_price",
        "unit",
        "eia_series_id",
        F.col("received_at").alias("updated_at"),
    )


def conformed_balances(balances: DataFrame) -> DataFrame:
    """Return balances with their ID, implied balance, stock cover and drawdown risk."""
    generated_id = identifiers.balance_id("commodity_code", "period", "date")
    cover_days = stock_cover_days(without_demand=0.0)
    return balances.select(
        "record_id",
        coalesce_id("balance_id", generated_id).alias("balance_id"),
        "commodity_code",
        "period",
        "date",
        *BALANCE_MEASURES,
        round_half_away(implied_balance()).alias("implied_balance_mbd"),
        round_half_away(cover_days, 1).alias("inventory_coverage_days"),
        drawdown_risk(cover_days).alias("drawdown_risk"),
    )


def conformed_pipes(pipes: DataFrame) -> DataFrame:
    """Return pipelines with their ID, disruption flag and utilization (0 unless capacity is positive)."""
    return pipes.select(
        "record_id",
        coalesce_id("pipeline_id", identifiers.pipe_id("name")).alias("pipeline_id"),
        "name",
        "commodity",
        "origin",
        "destination",
        "capacity_bpd",
        "current_flow_bpd",
        F.when(F.col("capacity_bpd") > 0, assets.pipe_utilization_pct())
        .otherwise(0.0)
        .alias("utilization_pct"),
        "status",
        "length_miles",
        "countries_crossed",
        assets.pipe_is_disrupted().alias("is_disrupted"),
    )


def conformed_refineries(refineries: DataFrame) -> DataFrame:
    """Return refineries with their ID, recomputing throughput since the source value may be stale."""
    return refineries.select(
        "record_id",
        coalesce_id("refinery_id", identifiers.refinery_id("name", "region")).alias(
            "refinery_id"
        ),
        "name",
        "region",
        "country",
        "capacity_bpd",
        "utilization_pct",
        "status",
        "crude_type",
        assets.refinery_throughput().alias("throughput_bpd"),
    ).withColumn("offline_bpd", assets.refinery_unused_capacity())


def conformed_signals(signals: DataFrame) -> DataFrame:
    """Return signals with their ID and timestamp, recomputing the composite score and rating from the components."""
    return (
        signals.withColumn(
            "generated_at", F.coalesce(parse_utc_time("generated_at"), "received_at")
        )
        .withColumn(
            "signal_id",
            coalesce_id(
                "signal_id", identifiers.signal_id("commodity_code", "generated_at")
            ),
        )
        .withColumn("composite_score", composite_score())
        .withColumn("signal_rating", signal_rating("composite_score"))
        .select(
            "record_id",
            "signal_id",
            "commodity_code",
            "generated_at",
            *SCORES,
            "signal_rating",
            "ai_analysis",
            "confidence_score",
        )
    )
