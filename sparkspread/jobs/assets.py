"""Jobs that maintain the asset registry and write the weekly infrastructure reports."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import CRUDE_OIL
from sparkspread.jobs.status import RunStatus
from sparkspread.operators import assets, infrastructure
from sparkspread.sinks import layouts
from sparkspread.sinks.scratch import cached
from sparkspread.sinks.tables import TableLayout
from sparkspread.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)


def merge_snapshots(
    warehouse: Warehouse, pipes: DataFrame, refineries: DataFrame
) -> RunStatus:
    """Upsert snapshots into the current pipe and refinery tables. Late-arriving data never overwrites newer data.

    Snapshots with an unknown status are recorded for review but still merged.
    """

    def upsert_snapshots(layout: TableLayout, snapshots: DataFrame) -> int:
        updates = assets.nullify_non_finite(snapshots).withColumn(
            "first_seen", F.col("snapshot_date")
        )
        return warehouse.table(layout).upsert(
            updates, partial(assets.registry_entries, id_column=layout.keys[0])
        )

    unknown_status_df = assets.unknown_statuses(
        assets.union_asset_reports(pipes, refineries)
    )
    counts = warehouse.write_together(
        pipes=lambda: upsert_snapshots(layouts.PIPES, pipes),
        refineries=lambda: upsert_snapshots(layouts.REFINERIES, refineries),
        unknown_statuses=lambda: warehouse.table(layouts.UNKNOWN_STATUSES).insert_new(
            unknown_status_df
        ),
    )
    return RunStatus(counts=counts)


def report_infrastructure(
    warehouse: Warehouse,
    pipes: DataFrame,
    refineries: DataFrame,
    run_at: datetime,
    commodity: str = CRUDE_OIL,
    include_pipes: bool = True,
    include_refineries: bool = True,
    file_format: str = "parquet",
) -> RunStatus:
    """Save the selected reports and idempotently append this run's summary to the history.

    A failed report is recorded in the status and does not block the other report or the summary.
    Each commodity's pipe report has its own directory, and each snapshot table is scanned once.
    """
    with _cache_latest_snapshots(pipes, refineries) as latest:
        return _write_infrastructure_report(
            warehouse,
            *latest,
            run_at,
            commodity,
            include_pipes,
            include_refineries,
            file_format,
        )


def report_commodities(
    warehouse: Warehouse,
    pipes: DataFrame,
    refineries: DataFrame,
    run_at: datetime,
    commodities: Sequence[str],
) -> RunStatus:
    """Write the `report_infrastructure` outputs for each commodity, saving the shared refinery report once."""
    with _cache_latest_snapshots(pipes, refineries) as latest:
        write_report = partial(
            _write_infrastructure_report,
            warehouse,
            *latest,
            run_at,
            include_pipes=True,
            file_format="parquet",
        )
        statuses = {
            name: write_report(name, include_refineries=name == commodities[0])
            for name in commodities
        }
    return RunStatus.of_steps(statuses)


@contextmanager
def _cache_latest_snapshots(
    pipes: DataFrame, refineries: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    with (
        cached(
            assets.get_latest_snapshots(pipes.drop("countries_crossed"), "pipeline_id")
        ) as latest_pipes,
        cached(
            assets.get_latest_snapshots(refineries, "refinery_id")
        ) as latest_refineries,
    ):
        yield latest_pipes, latest_refineries


def _write_infrastructure_report(
    warehouse: Warehouse,
    pipes: DataFrame,
    refineries: DataFrame,
    run_at: datetime,
    commodity: str,
    include_pipes: bool,
    include_refineries: bool,
    file_format: str,
) -> RunStatus:
    outputs, errors = {}, {}

    def save_report(name: str, subdir: str, build_fn: Callable[[], DataFrame]) -> None:
        try:
            outputs[name] = warehouse.save(
                f"reports/infrastructure/{subdir}", build_fn(), file_format
            )
        except Exception as error:
            _log.exception("The %s report failed", name)
            errors[name] = str(error)

    def append_summary() -> int:
        with cached(
            infrastructure.build_current_summary(pipes, refineries, run_at, commodity)
        ) as summary:
            return warehouse.table(layouts.SUMMARY_HISTORY).insert_new(summary)

    writers = {"summary": append_summary}
    if include_pipes:
        build_report = partial(infrastructure.pipe_report, pipes, run_at, commodity)
        writers["pipes"] = partial(
            save_report, "pipes", f"pipes/{quote_plus(commodity)}", build_report
        )
    if include_refineries:
        build_report = partial(infrastructure.refinery_report, refineries, run_at)
        writers["refineries"] = partial(
            save_report, "refineries", "refineries", build_report
        )
    return RunStatus(
        outputs,
        {"summaries_added": warehouse.write_together(**writers)["summary"]},
        errors,
    )
