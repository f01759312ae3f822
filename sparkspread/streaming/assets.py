"""Streaming jobs for pipeline and refinery snapshots."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkspread.domain import CRUDE_OIL
from sparkspread.functions.dates import month_start
from sparkspread.jobs.status import Counts
from sparkspread.operators.assets import (
    ASSET_KEY,
    WEEK_KEY,
    union_asset_reports,
    detect_status_changes,
    weekly_state,
)
from sparkspread.operators.infrastructure import (
    SUMMARY_INPUT_COLUMNS,
    build_weekly_summary,
)
from sparkspread.sinks import layouts
from sparkspread.sinks.scratch import Checkpoint
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.streaming.runner import start_stream

_ALERT_COLUMNS = ("alert", "status", "previous_status")


def summarize_weeks(
    warehouse: Warehouse,
    pipes: DataFrame,
    refineries: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one crude oil disruption summary per week. A late report updates the row for its week."""
    state_table = warehouse.table(layouts.SUMMARY_STATE)

    def process_batch(reports: DataFrame) -> Counts:
        state_table.upsert(
            reports, partial(weekly_state, columns=SUMMARY_INPUT_COLUMNS)
        )
        summary_df = build_weekly_summary(state_table.read_near(reports), CRUDE_OIL)
        return {"written": warehouse.table(layouts.WEEKLY_SUMMARY).replace(summary_df)}

    reports = union_asset_reports(pipes, refineries).select(
        *layouts.SUMMARY_STATE.columns
    )
    return start_stream(
        warehouse,
        "infrastructure_summary",
        reports,
        process_batch,
        every,
        cache_batches=False,
    )


def raise_alerts(
    warehouse: Warehouse,
    pipes: DataFrame,
    refineries: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for every disruption and restoration.

    An alert invalidated by a correction is soft-deleted with `is_withdrawn`, since consumers may
    have acted on it. Each batch reads back only as far as the months needed to find each asset's
    preceding report, and rewrites only the monthly partitions in which an alert changes.
    """
    state_table = warehouse.table(layouts.ALERT_STATE)
    alerts_table = warehouse.table(layouts.ALERTS)

    def process_batch(reports: DataFrame) -> Counts:
        state_table.upsert(
            reports, partial(weekly_state, columns=("status", "is_disrupted"))
        )
        batch_assets = reports.groupBy(*ASSET_KEY).agg(
            F.min("snapshot_date").alias("first_week")
        )
        first_month = _track_months_and_find_start(warehouse, reports, batch_assets)

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(batch_assets, list(ASSET_KEY)).filter(
                "snapshot_date >= first_week"
            )

        with alerts_table.writing():
            state_df = state_table.read_months(first_month, date.max).join(
                batch_assets, list(ASSET_KEY), "left_semi"
            )
            active_alerts = alerts_table.read_months(first_month, date.max).filter(
                "NOT is_withdrawn"
            )
            changes = Checkpoint(
                _diff_alerts(
                    filter_affected(active_alerts),
                    filter_affected(detect_status_changes(state_df)),
                )
            )
            alerts_table.merge(
                changes.rows,
                lambda old, new: old.join(new, list(WEEK_KEY), "left_anti").unionByName(
                    new
                ),
            )
        changes.discard()
        return {"changed": changes.count}

    reports = union_asset_reports(pipes, refineries).select(
        *layouts.ALERT_STATE.columns
    )
    return start_stream(
        warehouse,
        "disruption_alerts",
        reports,
        process_batch,
        every,
        cache_batches=False,
    )


def standing_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the stored alerts that have not been withdrawn."""
    return (
        warehouse.table(layouts.ALERTS)
        .read()
        .filter("NOT is_withdrawn")
        .drop("is_withdrawn")
    )


def _track_months_and_find_start(
    warehouse: Warehouse, reports: DataFrame, batch_assets: DataFrame
) -> date:
    """Index each asset's reported months and return the earliest month needed to find the batch's preceding reports."""
    index_table = warehouse.table(layouts.REPORTED_MONTHS)
    all_months = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("months")))
    ).alias("months")
    entries = reports.withColumn("months", F.array(month_start("snapshot_date")))
    index_table.upsert(entries, lambda df: df.groupBy(*ASSET_KEY).agg(all_months))
    first_batch_month = month_start("first_week")
    lookback_month = F.coalesce(
        F.array_max(F.filter("months", lambda month: month < first_batch_month)),
        first_batch_month,
    )
    return (
        batch_assets.join(index_table.read(), list(ASSET_KEY))
        .agg(F.min(lookback_month))
        .first()[0]
        or date.max
    )


def _diff_alerts(active_alerts: DataFrame, expected_alerts: DataFrame) -> DataFrame:
    """Return the alerts to insert, update or withdraw."""
    before_df = active_alerts.select(
        *WEEK_KEY, F.struct(*_ALERT_COLUMNS).alias("before")
    )
    after_df = expected_alerts.select(
        *WEEK_KEY, F.struct(*_ALERT_COLUMNS).alias("after")
    )
    return (
        before_df.join(after_df, list(WEEK_KEY), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            *WEEK_KEY,
            "coalesce(after, before) AS latest",
            "after IS NULL AS is_withdrawn"
        )
        .select(*WEEK_KEY, "latest.*", "is_withdrawn")
    )
