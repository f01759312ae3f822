"""Jobs that write and backfill signals."""

from pyspark.sql import DataFrame

from sparkspread.functions.identifiers import signal_id
from sparkspread.jobs.status import RunStatus
from sparkspread.operators.hot_keys import get_max_row_per_key
from sparkspread.operators.prices import build_daily_history
from sparkspread.operators.signals import historical_signals, with_scores
from sparkspread.operators.validation import (
    screen_requests,
    screen_signals,
    storable_signals,
)
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse


def write_signals(
    warehouse: Warehouse, drafts: DataFrame, catalog: DataFrame
) -> RunStatus:
    """Append valid drafts to the signals table and quarantine the rest.

    Drafts in a batch with the same code and second are deduplicated, keeping the highest `draft_id`.
    Existing signals are never updated.
    """
    validated = screen_signals(drafts, catalog)
    signals = get_max_row_per_key(
        storable_signals(validated), ["signal_id"], ["draft_id"]
    )
    counts = warehouse.write_together(
        refused=lambda: warehouse.table(layouts.REJECTED_DRAFTS).insert_new(
            validated.filter("reason IS NOT NULL")
        ),
        written=lambda: warehouse.table(layouts.SIGNALS).insert_new(signals),
    )
    return RunStatus(counts=counts)


def score_requests(
    warehouse: Warehouse, requests: DataFrame, catalog: DataFrame
) -> RunStatus:
    """Append one signal per valid request and quarantine invalid requests with their rejection reason."""
    validated = screen_requests(requests, catalog)
    signals = (
        with_scores(validated.filter("reason IS NULL"))
        .withColumnRenamed("requested_at", "generated_at")
        .withColumn("signal_id", signal_id("commodity_code", "generated_at"))
    )
    counts = warehouse.write_together(
        refused=lambda: warehouse.table(layouts.REJECTED_REQUESTS).insert_new(
            validated.filter("reason IS NOT NULL")
        ),
        written=lambda: warehouse.table(layouts.REQUEST_SIGNALS).insert_new(signals),
    )
    return RunStatus(counts=counts)


def replay_requests(warehouse: Warehouse, catalog: DataFrame) -> RunStatus:
    """Score rejected and dead-lettered requests that are now valid, e.g. after their code is added to the catalog.

    They also remain in quarantine as a record of the original rejection.
    """
    rejected_requests = warehouse.table(layouts.REJECTED_REQUESTS).read().drop("reason")
    dead_letters = (
        warehouse.table(layouts.DEAD_LETTERS)
        .read()
        .filter("request IS NOT NULL")
        .select("request.*")
    )
    return score_requests(
        warehouse, rejected_requests.unionByName(dead_letters), catalog
    )


def backfill_signals(
    warehouse: Warehouse, records: DataFrame, reports: DataFrame
) -> RunStatus:
    """Recompute signals for every priced date as the 'history' output, overwriting the previous backfill."""
    history = historical_signals(build_daily_history(records), reports)
    return RunStatus({"history": warehouse.save("tables/signal_history", history)})
