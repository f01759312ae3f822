"""Tests for streaming queries with out-of-order data, duplicates, restarts and failures."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparkspread.commands import STREAMS, Commands
from sparkspread.sinks import layouts
from sparkspread.sinks.tables import StoredTable
from sparkspread.sources.tables import read_table, stream_table
from sparkspread.streaming.assets import standing_alerts
from sparkspread.streaming.signals import refresh_signals
from tests.rows import commodity, pipe, scoring_request
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    utc,
    values,
)


def stored(layout, *excluded_columns):
    return lambda warehouse: warehouse.table(layout).read().drop(*excluded_columns)


# Maps each stream to the query providing its reference SQL and a reader for its stored output.
STREAM_OUTPUTS = {
    "price-ingest": ("stream_price_ingest", stored(layouts.PRICES)),
    "price-indicators": (
        "stream_price_indicators",
        stored(layouts.INDICATORS, "recent_prices"),
    ),
    "signal-refresh": ("stream_signal_refresh", stored(layouts.REQUEST_SIGNALS)),
    "narrative-match": ("stream_narrative_match", stored(layouts.MATCHES)),
    "infrastructure-summary": ("stream_infra_summary", stored(layouts.WEEKLY_SUMMARY)),
    "disruption-alerts": ("stream_disruption_alerts", standing_alerts),
    "feed-health": ("stream_feed_health", stored(layouts.FEED_HEALTH)),
    "quarantine": (
        "stream_quarantine",
        stored(layouts.DEAD_LETTERS, "payload", "request"),
    ),
}


@pytest.fixture
def commands(warehouse, tmp_path):
    return Commands(str(tmp_path / "landing"), warehouse)


def write_landing_file(commands: Commands, name: str, rows: list[dict]) -> None:
    table_dir = Path(commands.data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so rename the file only once it is fully written.
    pq.write_table(arrow_table(name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def inject_failure_after_first_write(patch: pytest.MonkeyPatch) -> None:
    def fail_after(write):
        def wrapper(*args):
            write(*args)
            raise OSError("power cut")

        return wrapper

    for method in ("append", "_overwrite", "_publish"):
        patch.setattr(StoredTable, method, fail_after(getattr(StoredTable, method)))


@pytest.mark.parametrize("stream", STREAMS)
def test_result_is_independent_of_batching_order_and_restarts(
    commands, awkward_dir, monkeypatch, stream
):
    _, source_tables, lookup_tables = STREAMS[stream]
    for name in lookup_tables:
        write_landing_file(commands, name, read_table_rows(awkward_dir, name))
    inputs = {name: read_table_rows(awkward_dir, name) for name in source_tables}
    for rows in inputs.values():
        random.Random(4).shuffle(rows)

    def write_chunk(index: int) -> None:
        for name, rows in inputs.items():
            write_landing_file(commands, name, rows[index::3])

    write_chunk(0)
    commands.stream(stream)
    write_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_failure_after_first_write(patch)
        commands.stream(stream)
    write_chunk(2)
    write_chunk(0)
    commands.stream(stream, files_per_batch=1)

    query_name, read_result = STREAM_OUTPUTS[stream]
    assert_matches_sql(read_result(commands.warehouse), query_name, awkward_dir)


def test_successive_corrections_withdraw_and_restore_alert(commands):
    write_landing_file(commands, "refinery_snapshots", [])
    for report_id, status, is_withdrawn in (
        (1, "Shutdown", False),
        (2, "Operational", True),
        (3, "Shutdown", False),
    ):
        write_landing_file(
            commands, "pipe_snapshots", [pipe(report_id, "P", "2025-10-06", status)]
        )
        commands.stream("disruption-alerts")
        alerts = commands.warehouse.table(layouts.ALERTS).read()
        assert values(alerts, "alert", "is_withdrawn") == [("disrupted", is_withdrawn)]


def test_alert_lookback_stops_at_previous_report_even_across_gaps(commands):
    write_landing_file(commands, "refinery_snapshots", [])
    history = [
        pipe(1, "P", "2025-01-06", "Operational"),
        pipe(2, "P", "2025-04-07", "Shutdown"),
    ]
    write_landing_file(commands, "pipe_snapshots", history)
    commands.stream("disruption-alerts")
    for path in Path(commands.warehouse.table(layouts.ALERT_STATE).path).glob(
        "*=2025-01-01/part-*"
    ):
        # Corrupt the file on purpose so that reading it would fail the test.
        path.write_bytes(b"unreadable")
    write_landing_file(
        commands, "pipe_snapshots", [pipe(3, "P", "2025-10-06", "Operational")]
    )
    commands.stream("disruption-alerts")
    alerts = values(standing_alerts(commands.warehouse), "alert", "previous_status")
    assert alerts == [("disrupted", "Operational"), ("restored", "Shutdown")]


def test_response_matches_late_arriving_request_from_previous_month(commands):
    write_landing_file(commands, "market_inputs", [])
    write_landing_file(
        commands,
        "model_responses",
        [
            {
                "response_id": 7,
                "request_id": 1,
                "responded_at": utc("2025-11-01"),
                "body": "{}",
            }
        ],
    )
    commands.stream("narrative-match")
    write_landing_file(
        commands, "market_inputs", [scoring_request(1, at="2025-10-31T23:50")]
    )
    commands.stream("narrative-match")
    assert values(
        commands.warehouse.table(layouts.MATCHES).read(), "response_id", "ai_analysis"
    ) == [(7, "")]


def test_each_record_is_routed_intact_to_exactly_one_table(
    spark, warehouse, awkward_dir
):
    Commands(awkward_dir, warehouse).stream("quarantine")
    dead_letters = warehouse.table(layouts.DEAD_LETTERS).read()
    for name, column, accepted_layout in (
        ("provider_payloads", "payload", layouts.ACCEPTED_PAYLOADS),
        ("market_inputs", "request", layouts.ACCEPTED_REQUESTS),
    ):
        rejected_df = dead_letters.filter(f"{column} IS NOT NULL").select(f"{column}.*")
        input_df = spark.read.parquet(f"{awkward_dir}/{name}.parquet").distinct()
        assert_same_rows(
            values(rejected_df.union(warehouse.table(accepted_layout).read())),
            values(input_df),
        )


def test_dead_letter_stays_quarantined_after_catalog_change(commands):
    for entries in ([], [commodity("NEW")]):
        write_landing_file(commands, "energy_commodities", entries)
        write_landing_file(commands, "provider_payloads", [])
        write_landing_file(commands, "market_inputs", [scoring_request(1, "NEW")])
        commands.stream("quarantine")
    assert values(commands.warehouse.table(layouts.DEAD_LETTERS).read(), "reason") == [
        ("bad_code",)
    ]
    assert commands.warehouse.table(layouts.ACCEPTED_REQUESTS).read().isEmpty()


def test_rejected_requests_are_stored_with_reason(commands):
    write_landing_file(commands, "energy_commodities", [commodity("WTI")])
    write_landing_file(
        commands,
        "market_inputs",
        [scoring_request(1, utilization_pct=101.0), scoring_request(2, "wti")],
    )
    commands.stream("signal-refresh")
    rejected_df = commands.warehouse.table(layouts.REJECTED_REQUESTS).read()
    assert values(rejected_df, "request_id", "reason") == [
        (1, "bad_utilization"),
        (2, "bad_code"),
    ]


@pytest.mark.parametrize("stream", ["signal-refresh", "quarantine"])
def test_replay_scores_newly_valid_requests_exactly_once(commands, stream):
    for name in ("energy_commodities", "provider_payloads"):
        write_landing_file(commands, name, [])
    write_landing_file(
        commands,
        "market_inputs",
        [scoring_request(1, "NEW"), scoring_request(2, "NEW", inventory_days=-1.0)],
    )
    commands.stream(stream)
    write_landing_file(commands, "energy_commodities", [commodity("NEW")])
    assert [commands.replay_requests().counts["written"] for _ in range(2)] == [1, 0]
    signals = commands.warehouse.table(layouts.REQUEST_SIGNALS).read()
    assert values(signals, "signal_id", "composite_score") == [
        ("NEW_20251001_000000", 59.0)
    ]


def test_running_stream_picks_up_commodity_added_to_catalog(spark, commands):
    write_landing_file(commands, "energy_commodities", [])
    write_landing_file(commands, "market_inputs", [scoring_request(1, "NEW")])
    requests = stream_table(spark, commands.data_dir, "market_inputs")
    read_catalog = partial(read_table, spark, commands.data_dir, "energy_commodities")
    query = refresh_signals(
        commands.warehouse, requests, read_catalog, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_landing_file(commands, "energy_commodities", [commodity("NEW")])
        write_landing_file(commands, "market_inputs", [scoring_request(2, "NEW")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        commands.warehouse.table(layouts.REQUEST_SIGNALS).read(), "request_id"
    ) == [(2,)]
