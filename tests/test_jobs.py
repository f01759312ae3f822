"""Tests for batch job outputs, status reporting and rerun behavior."""

import json
from datetime import date
from pathlib import Path

import pytest

from sparkspread.jobs import assets, balances, prices, records, signals
from sparkspread.jobs.status import StepFailedError
from sparkspread.operators import feeds
from sparkspread.operators.prices import fill_price_gaps
from sparkspread.sinks import layouts, raw_zone
from tests.rows import (
    balance,
    commodity,
    draft,
    inbound_record,
    pipe,
    price,
    refinery,
    spot_payload,
)
from tests.support import utc, values

RUN_AT = utc("2025-11-10T03:00")


def json_lines(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(folder).rglob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_ingest_partitions_requested_codes_by_day_and_quarantines_errors(
    warehouse, table
):
    catalog = table("energy_commodities", commodity("WTI"), commodity("HH"))
    payloads = table(
        "provider_payloads",
        spot_payload(
            1,
            "WTI",
            "2025-10-02T23:59:59.000001",
            {"2025-10-01": "70.5", "2025-09-30": "NA"},
        ),
        spot_payload(2, "WTI", "2025-10-03", {}, body="<html>"),
        spot_payload(3, "HH", "2025-10-03", {"2025-10-01": 3}),
    )
    status = prices.ingest_spot_prices(
        warehouse, payloads, catalog, ["WTI", "NO_SUCH_CODE"]
    )
    path = status.outputs["records"].path
    assert (status.status, status.counts) == (
        "completed",
        {"records_fetched": 1, "payload_errors": 2},
    )
    assert json_lines(path) == json_lines(f"{path}/year=2025/month=10/day=02")
    assert [
        (line["price_value"], line["ingested_at"]) for line in json_lines(path)
    ] == [(70.5, "2025-10-02T23:59:59.000001Z")]
    errors = values(
        warehouse.table(layouts.PAYLOAD_ERRORS).read(),
        "payload_id",
        "position",
        "reason",
    )
    assert errors == [(1, 1, "bad_value"), (2, -1, "not_json")]


def test_ingest_rerun_overwrites_only_affected_partitions(warehouse, table):
    catalog = table("energy_commodities", commodity("WTI"))
    initial_payloads = [
        spot_payload(1, "WTI", "2025-10-02", {"2025-10-01": 1}),
        spot_payload(2, "WTI", "2025-10-03", {"2025-10-01": 2}),
    ]
    prices.ingest_spot_prices(
        warehouse, table("provider_payloads", *initial_payloads), catalog
    )
    rerun_payloads = table(
        "provider_payloads", spot_payload(3, "WTI", "2025-10-03", {"2025-10-01": 3})
    )
    status = prices.ingest_spot_prices(warehouse, rerun_payloads, catalog)
    assert values(status.outputs["records"].rows, "price_value") == [(3.0,)]
    assert values(raw_zone.read_spot_prices(warehouse), "price_value") == [
        (1.0,),
        (3.0,),
    ]


def test_ingest_of_selected_codes_preserves_other_codes(warehouse, table):
    catalog = table("energy_commodities", commodity("WTI"), commodity("HH"))
    for codes, wti, gas in ((None, 70, 3), (["WTI"], 71, 4)):
        payloads = (
            spot_payload(n, code, "2025-10-02", {"2025-10-01": n})
            for code, n in (("WTI", wti), ("HH", gas))
        )
        status = prices.ingest_spot_prices(
            warehouse, table("provider_payloads", *payloads), catalog, codes
        )
    assert values(status.outputs["records"].rows, "price_value") == [(71.0,)]
    assert values(
        raw_zone.read_spot_prices(warehouse), "commodity_code", "price_value"
    ) == [("HH", 3.0), ("WTI", 71.0)]


def test_ingest_fetched_since_filters_by_utc_date(warehouse, table):
    payloads = table(
        "provider_payloads",
        spot_payload(1, "WTI", "2025-10-02T23:59:59.999999", {"2025-10-01": 1}),
        spot_payload(2, "WTI", "2025-10-03T00:00", {"2025-10-01": 2}),
    )
    catalog = table("energy_commodities", commodity("WTI"))
    prices.ingest_spot_prices(
        warehouse, payloads, catalog, fetched_since=date(2025, 10, 3)
    )
    assert values(raw_zone.read_spot_prices(warehouse), "run_date", "price_value") == [
        (date(2025, 10, 3), 2.0)
    ]


def test_missing_value_fills_absent_price_but_not_explicit_null(warehouse, table):
    body = json.dumps(
        {
            "response": {
                "data": [
                    {"period": "2025-10-01"},
                    {"period": "2025-09-30", "value": None},
                ]
            }
        }
    )
    payloads = table(
        "provider_payloads", spot_payload(1, "WTI", "2025-10-02", {}, body=body)
    )
    catalog = table("energy_commodities", commodity("WTI"))
    status = prices.ingest_spot_prices(warehouse, payloads, catalog, missing_value=0.0)
    assert values(status.outputs["records"].rows, "price_date", "price_value") == [
        (date(2025, 10, 1), 0.0)
    ]


def test_empty_ingest_writes_nothing(warehouse, table):
    status = prices.ingest_spot_prices(
        warehouse, table("provider_payloads"), table("energy_commodities")
    )
    assert status.summary()["outputs"] == {"records": {"path": "", "rows": 0}}
    assert not Path(warehouse.root).exists()


def test_jsonl_load_quarantines_only_malformed_lines(warehouse, tmp_path):
    record = {
        "commodity_code": "A",
        "price_date": "2025-10-01",
        "price_value": 0,
        "source": "EIA",
    }
    # The second and third lines are intentionally malformed.
    lines = [
        json.dumps({**record, "ingested_at": "2025-10-02T01:00:00"}),
        '{"commodity_code": "B", "pri',
        json.dumps(record),
    ]
    (tmp_path / "prices.json").write_text("\n".join(lines))
    prices.load_price_jsonl(warehouse, str(tmp_path / "prices.json"))
    assert values(
        warehouse.table(layouts.PRICES).read(), "price_value", "ingested_at"
    ) == [(0.0, utc("2025-10-02T01:00"))]
    rejected = values(
        warehouse.table(layouts.REJECTED_PRICES).read(), "broken_line", "reason"
    )
    assert rejected == [(None, "malformed"), (lines[1], "malformed")]


@pytest.mark.parametrize("order", [1, -1])
def test_supplementary_prices_only_fill_gaps_regardless_of_load_order(
    warehouse, table, order
):
    points = [
        {"date": f"2025-10-0{day}", "value": value}
        for day, value in ((1, "99"), (2, "71"), (3, "."))
    ]
    overrides = {
        "feed": "alphavantage",
        "series_id": "WTI",
        "body": json.dumps({"data": points}),
    }
    payload = spot_payload(1, "WTI", "2025-11-05", {}, **overrides)
    unmatched = {
        **payload,
        "payload_id": 2,
        "series_id": "wti",
        "body": json.dumps({"data": points[:1]}),
    }
    payloads = table("provider_payloads", payload, unmatched)
    catalog = table("energy_commodities", commodity("WTI"))
    loads = [
        lambda: prices.load_prices(
            warehouse, table("price_series", price("WTI", "2025-10-01", 70.0))
        ),
        lambda: prices.load_supplementary_prices(
            warehouse, payloads, catalog, table("price_series")
        ),
    ]
    for load in loads[::order]:
        load()
    stored = (
        warehouse.table(layout).read()
        for layout in (layouts.PRICES, layouts.SUPPLEMENTARY_PRICES)
    )
    assert values(fill_price_gaps(*stored), "price_value", "source") == [
        (70.0, "EIA"),
        (71.0, "AlphaVantage"),
    ]
    errors = values(
        warehouse.table(layouts.PAYLOAD_ERRORS).read(),
        "payload_id",
        "position",
        "reason",
    )
    assert errors == [(1, 2, "bad_value"), (2, 0, "unknown_code")]


def test_append_points_does_not_rewrite_existing_files(warehouse, table):
    point = table("price_points", {"series_id": "S", "price_value": 1.0})
    points_table = warehouse.table(layouts.PRICE_POINTS)
    prices.append_points(warehouse, point)
    files_before = set(points_table.read().inputFiles())
    prices.append_points(warehouse, point)
    assert files_before < set(points_table.read().inputFiles())
    assert values(points_table.read(), "price_value", "volume") == [
        (1.0, 0.0),
        (1.0, 0.0),
    ]


def test_replay_list_contains_only_open_failures(warehouse, table):
    payloads = table(
        "provider_payloads",
        spot_payload(1, "A", "2025-10-01", {}, body=""),
        spot_payload(2, "A", "2025-10-15", {}),
        spot_payload(3, "B", "2025-10-01", {}, body=""),
        spot_payload(4, "B", "2025-10-15T00:00:01", {}),
        spot_payload(5, "B", "2025-10-27", {}, body=""),
    )
    status = prices.review_failed_fetches(warehouse, payloads, utc("2025-11-10"))
    assert values(status.outputs["failures"].rows, "payload_id", "state") == [
        (1, "replaced"),
        (3, "expired"),
        (5, "open"),
    ]
    assert [
        line["payload_id"] for line in json_lines(status.outputs["replay_list"].path)
    ] == [5]


def test_quote_board_supports_crude_and_gas(table):
    catalog = table(
        "energy_commodities", commodity("WTI", fred_series_id="S.WTI"), commodity("HH")
    )
    quote = spot_payload(
        1,
        "WTI",
        "2025-10-01",
        {},
        feed="fred",
        body='{"observations": [{"value": "78.50"}]}',
    )
    payloads = table("provider_payloads", quote)
    assert values(feeds.build_quote_board(payloads, catalog, feeds.CRUDE_BOARD)) == [
        (date(2025, 10, 1), 78.5, None)
    ]
    assert feeds.build_quote_board(payloads, catalog, feeds.GAS_BOARD).columns == [
        "board_date",
        "ng",
    ]


def test_price_statistics_respect_codes_lookback_and_as_of_date(warehouse, table):
    history = [
        price(code, f"2025-03-0{day}", float(day))
        for code in ("WTI", "HH")
        for day in range(1, 8)
    ]
    catalog = table("energy_commodities", commodity("WTI"), commodity("HH"))
    status = prices.report_price_statistics(
        warehouse,
        table("price_series", *history),
        catalog,
        date(2025, 3, 5),
        days=2,
        codes=["HH", "OTHER"],
    )
    assert status.counts == {"commodities_processed": 1}
    assert status.outputs["report"].path.endswith("prices/stats")
    assert values(
        status.outputs["report"].rows,
        "latest_price",
        "price_2_days_ago",
        "avg_price_2d",
    ) == [(5.0, 4.0, 4.0)]


def test_balance_report_filters_by_code(warehouse, table):
    reports = [
        balance(1, "WTI", "2025-10-03"),
        balance(2, "WTI", "2025-10-10"),
        balance(3, "HH", "2025-10-03"),
    ]
    status = balances.report_supply_demand(
        warehouse, table("supply_demand_balance", *reports), RUN_AT, ["WTI"]
    )
    assert (status.counts, status.outputs["report"].count) == (
        {"commodities_processed": 1},
        2,
    )


def test_revised_balance_replaces_entire_row_regardless_of_load_order(warehouse, table):
    initial = table(
        "supply_demand_balance",
        balance(9, "WTI", "2025-10-03", imports_mbd=1.0),
        balance(1, "WTI", None),
    )
    revised = table(
        "supply_demand_balance",
        balance(2, "WTI", "2025-10-03", "2025-11-02", exports_mbd=2.0),
    )
    for batch in (initial, revised, initial):
        balances.load_balances(warehouse, batch)
    assert values(
        warehouse.table(layouts.BALANCES).read(), "imports_mbd", "exports_mbd"
    ) == [(None, 2.0)]
    assert values(
        warehouse.table(layouts.REJECTED_BALANCES).read(), "report_id", "reason"
    ) == [(1, "missing_date")]


def test_late_arriving_snapshot_only_updates_first_seen(warehouse, table):
    for snapshot in (
        pipe(1, "P", "2025-10-13", "Shutdwn"),
        pipe(2, "P", "2025-10-06", "Operational"),
    ) * 2:
        assets.merge_snapshots(
            warehouse, table("pipe_snapshots", snapshot), table("refinery_snapshots")
        )
    assert values(warehouse.table(layouts.PIPES).read(), "status", "first_seen") == [
        ("Shutdwn", date(2025, 10, 6))
    ]
    assert values(warehouse.table(layouts.UNKNOWN_STATUSES).read(), "report_id") == [
        (1,)
    ]


def test_report_failure_is_isolated_and_rerun_adds_no_duplicates(warehouse, table):
    pipes = table("pipe_snapshots", pipe(1, "P", "2025-10-06", "Shutdown"))
    refineries = table(
        "refinery_snapshots", refinery(1, "R", "2025-10-06", "Operating")
    )
    status = assets.report_infrastructure(
        warehouse, pipes.drop("origin"), refineries, RUN_AT
    )
    assert (status.status, list(status.errors), list(status.outputs)) == (
        "partial",
        ["pipes"],
        ["refineries"],
    )
    status = assets.report_infrastructure(
        warehouse, pipes, refineries, RUN_AT, include_refineries=False
    )
    assert (status.status, list(status.outputs)) == ("completed", ["pipes"])
    assert values(warehouse.table(layouts.SUMMARY_HISTORY).read()) == [
        ("Crude Oil", RUN_AT, 1, 0, None, 1)
    ]


def test_pipe_reports_are_written_per_commodity_and_failures_propagate(
    warehouse, table
):
    snapshots = pipe(1, "OIL", "2025-10-06", None), pipe(
        2, "GAS", "2025-10-06", None, commodity="Natural Gas"
    )
    pipes = table("pipe_snapshots", *snapshots)
    refineries = table("refinery_snapshots")
    commodities = ("Crude Oil", "All")
    steps = assets.report_commodities(
        warehouse, pipes, refineries, RUN_AT, commodities
    ).steps
    reported_ids = [
        values(steps[commodity].outputs["pipes"].rows, "pipeline_id")
        for commodity in commodities
    ]
    assert reported_ids == [[("OIL",)], [("GAS",), ("OIL",)]]
    with pytest.raises(StepFailedError, match="All.pipes failed"):
        assets.report_commodities(
            warehouse, pipes.drop("origin"), refineries, RUN_AT, ["All"]
        ).raise_if_partial()


def test_catalog_refresh_fails_without_stored_catalog(warehouse, table):
    with pytest.raises(StepFailedError, match="no stored catalog"):
        records.refresh_catalog_prices(
            warehouse, table("price_series"), date(2025, 10, 31), RUN_AT
        )


def test_merge_into_seeded_catalog_is_idempotent_and_exports_iso_timestamps(
    warehouse, table
):
    records.seed_catalog(warehouse, utc("2025-01-01"))
    seeded = values(
        warehouse.table(layouts.CATALOG).read(), "commodity_id", "current_price"
    )
    assert seeded == [
        (f"NRG_{code}", 0.0) for code in ("BRENT", "HH", "HO", "RBOB", "URANIUM", "WTI")
    ]
    inbound = table(
        "inbound_records",
        inbound_record(
            1, "commodity", code="WTI", commodity_id="OTHER", current_price="75"
        ),
        inbound_record(2, "commodity", code="PEAT", energy_type="Peat"),
        inbound_record(3, "commodity"),
    )
    for _ in range(2):
        exported = {
            line["code"]: line
            for line in json_lines(
                records.merge_commodity_records(warehouse, inbound)
                .outputs["export"]
                .path
            )
        }
        assert len(exported) == 6
        merged_values = [
            exported["WTI"][name]
            for name in (
                "commodity_id",
                "fred_series_id",
                "current_price",
                "updated_at",
            )
        ]
        assert merged_values == [
            "NRG_WTI",
            "DCOILWTICO",
            75.0,
            "2025-10-01T00:00:00.000000Z",
        ]
    assert values(warehouse.table(layouts.REJECTED_RECORDS).read(), "reason") == [
        ("bad_label",),
        ("missing_code",),
    ]


def test_price_refresh_preserves_other_catalog_columns(warehouse, table):
    records.import_catalog(
        warehouse,
        table("energy_commodities", commodity("WTI", unit="USD/t", current_price=1.0)),
    )
    latest_prices = table("price_series", price("WTI", "2025-10-01", -5.0))
    records.refresh_catalog_prices(warehouse, latest_prices, date(2025, 10, 31), RUN_AT)
    expected = table(
        "energy_commodities",
        commodity("WTI", unit="USD/t", current_price=-5.0, updated_at=RUN_AT),
    )
    assert values(warehouse.table(layouts.CATALOG).read()) == values(expected)


def test_export_is_flat_and_round_trips(warehouse, table):
    inbound = [
        inbound_record(
            1, "pipe", name="Far North", status="Shutdown", countries_crossed=["Ula"]
        ),
        inbound_record(2, "pipe", capacity_bpd="n/a"),
    ]
    export = records.conform_records(
        warehouse, table("inbound_records", *inbound), "pipe"
    ).outputs["export"]
    (line,) = json_lines(export.path)
    assert (line["pipeline_id"], line["capacity_bpd"], "countries_crossed" in line) == (
        "PIPE_Far_North",
        0.0,
        False,
    )
    assert values(
        warehouse.table(layouts.REJECTED_RECORDS).read(), "body", "reason"
    ) == [(inbound[1]["body"], "bad_number")]
    records.conform_records(
        warehouse,
        table("inbound_records", {**inbound[0], "body": json.dumps(line)}),
        "pipe",
    )
    assert json_lines(export.path) == [line]


def test_write_signals_is_idempotent(warehouse, table):
    drafts = table(
        "signal_drafts",
        draft(1, "WTI", "analyzed"),
        draft(2, "WTI", "analyzed", confidence_score=2.0),
    )
    for _ in range(2):
        signals.write_signals(
            warehouse, drafts, table("energy_commodities", commodity("WTI"))
        )
    stored = values(
        warehouse.table(layouts.SIGNALS).read(),
        "signal_id",
        "composite_score",
        "confidence_score",
    )
    assert stored == [("WTI_20251001_070000", 50.0, 0.5)]
    assert values(
        warehouse.table(layouts.REJECTED_DRAFTS).read(), "field", "reason"
    ) == [("confidence_score", "out_of_range")]


def test_backfill_overwrites_previous_backfill(warehouse, table):
    for code in ("OLD", "NEW"):
        history = table("price_series", price(code, "2025-10-01", 1.0))
        status = signals.backfill_signals(
            warehouse, history, table("supply_demand_balance")
        )
    assert values(status.outputs["history"].rows, "commodity_code") == [("NEW",)]
