"""Derive the weekly and current state of pipelines and refineries from snapshots and their corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread import domain
from sparkspread.functions import assets as formulas
from sparkspread.functions.columns import is_in, map_lookup, fill_null
from sparkspread.functions.numeric import finite_or_null
from sparkspread.operators.hot_keys import get_max_row_per_key

ASSET_KEY = ("asset_type", "asset_id")
WEEK_KEY = (*ASSET_KEY, "snapshot_date")

_REPORT_ORDER_COLUMNS = ("snapshot_date", "report_id")


def nullify_non_finite(snapshots: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns."""
    return snapshots.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in snapshots.dtypes
            if dtype == "double"
        }
    )


def normalize_pipe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add the common asset columns to pipeline snapshots."""
    return nullify_non_finite(snapshots).withColumns(
        {
            "asset_type": F.lit(domain.PIPE),
            "asset_id": F.col("pipeline_id"),
            "utilization_pct": formulas.pipe_utilization_pct(),
            "is_disrupted": formulas.pipe_is_disrupted(),
            "estimated_offline_bpd": formulas.pipe_offline_estimate(),
        }
    )


def normalize_refinery_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add the common asset columns to refinery snapshots, using metered throughput as the flow."""
    return nullify_non_finite(snapshots).withColumns(
        {
            "asset_type": F.lit(domain.REFINERY),
            "asset_id": F.col("refinery_id"),
            "commodity": F.lit(domain.CRUDE_OIL),
            "current_flow_bpd": F.col("throughput_bpd"),
            "is_disrupted": formulas.refinery_is_disrupted(),
            "estimated_offline_bpd": formulas.refinery_offline_estimate(),
            "capacity_offline_bpd": formulas.refinery_unused_capacity(),
        }
    )


def union_asset_reports(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Union pipeline and refinery snapshots (batch or streaming), filling missing columns with null."""
    return normalize_pipe_snapshots(pipes).unionByName(
        normalize_refinery_snapshots(refineries), allowMissingColumns=True
    )


def get_current_state(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from each asset's latest report, regardless of arrival order."""
    return get_max_row_per_key(
        reports.select(*ASSET_KEY, *_REPORT_ORDER_COLUMNS, *columns),
        ASSET_KEY,
        _REPORT_ORDER_COLUMNS,
    )


def get_latest_snapshots(snapshots: DataFrame, id_column: str) -> DataFrame:
    """Return the latest snapshot of each asset with all its columns."""
    return get_max_row_per_key(snapshots, [id_column], _REPORT_ORDER_COLUMNS)


def weekly_state(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from the latest revision for each asset and week."""
    return get_max_row_per_key(
        reports.select(*WEEK_KEY, "report_id", *columns), WEEK_KEY, ["report_id"]
    )


def registry_entries(entries: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate entries to the latest snapshot per asset, keeping the earliest `first_seen`."""
    value_columns = [
        name
        for name in entries.columns
        if name not in (id_column, "first_seen", *_REPORT_ORDER_COLUMNS)
    ]
    return (
        entries.groupBy(id_column)
        .agg(
            F.max(F.struct(*_REPORT_ORDER_COLUMNS, *value_columns)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(id_column, "newest.*", "first_seen")
    )


def build_registry_overview(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Return one row per registered asset. `is_listed` flags those in the latest snapshot of their type."""

    def with_listed_flag(registry: DataFrame) -> DataFrame:
        return registry.withColumn(
            "is_listed",
            F.col("snapshot_date") == registry.agg(F.max("snapshot_date")).scalar(),
        )

    return union_asset_reports(
        with_listed_flag(pipes), with_listed_flag(refineries)
    ).selectExpr(
        *ASSET_KEY,
        "name",
        "status",
        "capacity_bpd",
        "first_seen",
        "snapshot_date AS last_seen",
        "is_listed"
    )


def unknown_statuses(reports: DataFrame) -> DataFrame:
    """Return reports whose status is null or invalid for their asset type."""
    status_checks = {
        domain.PIPE: is_in("status", domain.PIPE_STATUSES),
        domain.REFINERY: is_in("status", domain.REFINERY_STATUSES),
    }
    return reports.filter(~map_lookup("asset_type", status_checks)).select(
        *WEEK_KEY, "report_id", "status"
    )


def detect_status_changes(weekly_states: DataFrame) -> DataFrame:
    """Return an alert for each week in which an asset became 'disrupted' or was 'restored'."""
    asset_window = Window.partitionBy(*ASSET_KEY).orderBy("snapshot_date")
    with_previous_state = weekly_states.withColumns(
        {
            "alert": F.when(F.col("is_disrupted"), "disrupted").otherwise("restored"),
            "was_disrupted": fill_null(F.lag("is_disrupted").over(asset_window), False),
            "previous_status": F.lag("status").over(asset_window),
        }
    )
    return with_previous_state.filter("is_disrupted != was_disrupted").select(
        *WEEK_KEY, "alert", "status", "previous_status"
    )
