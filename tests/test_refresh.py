"""End-to-end tests for the warehouse refresh, including idempotency and resuming after a failure."""

from datetime import date
from pathlib import Path

import pytest

from sparkspread.jobs.prices import ingest_spot_prices
from sparkspread.jobs.refresh import REFRESH_STEPS, WarehouseRefresh
from sparkspread.jobs.status import StepFailedError
from sparkspread.sinks import layouts, raw_zone
from tests.rows import balance, commodity, inbound_record, pipe, price, spot_payload
from tests.support import utc, values

INPUT_TABLES = {
    "energy_commodities": [
        commodity("WTI", current_price=1.0),
        commodity("IDLE", current_price=5.0),
    ],
    "inbound_records": [
        inbound_record(1, "commodity", code="NEW", eia_series_id="S.NEW")
    ],
    "provider_payloads": [
        spot_payload(1, "NEW", "2025-11-03", {"2025-11-03": 9, "2025-10-30": 8})
    ],
    "price_series": [
        price("WTI", "2024-01-02", 50.0),
        price("WTI", "2025-10-30", 70.0),
        price("WTI", "2025-10-31", 73.0),
        price("STRAY", "2025-10-31", 2.0),
    ],
    "supply_demand_balance": [
        balance(1, "GAS", "2025-10-24", consumption_mbd=1.0, inventory_mmbl=10.0),
        balance(2, "GAS", "2025-10-31", consumption_mbd=1.0, inventory_mmbl=25.0),
    ],
    "pipe_snapshots": [pipe(1, "P", "2025-10-06", "Shutdown")],
    "refinery_snapshots": [],
}


def test_failed_refresh_can_be_resumed_and_rerun(warehouse, table):
    tables = {name: table(name, *rows) for name, rows in INPUT_TABLES.items()}
    balances = tables.pop("supply_demand_balance")
    refresh = WarehouseRefresh(
        warehouse, tables.__getitem__, date(2025, 10, 31), utc("2025-11-10T03:00")
    )
    with pytest.raises(StepFailedError, match="'balances' failed"):
        refresh.run()

    tables["supply_demand_balance"] = balances
    for first_step, new_weeks in ((2, 2), (0, 0)):
        steps = refresh.run(resume_at=REFRESH_STEPS[first_step]).summary()["steps"]
        assert tuple(steps) == REFRESH_STEPS[first_step:]
        assert {step["status"] for step in steps.values()} == {"completed"}
        assert steps["balances"]["written"] == new_weeks
        assert values(refresh.coverage()) == [
            ("GAS", False, None, 0, 2, None, "Low"),
            ("IDLE", True, 5.0, 0, 0, None, None),
            ("NEW", True, 8.0, 2, 0, 8.0, None),
            ("STRAY", False, None, 1, 0, None, None),
            ("WTI", True, 73.0, 3, 0, 71.5, None),
        ]
        history = warehouse.table(layouts.SUMMARY_HISTORY).read()
        assert values(history, "commodity", "disrupted_pipelines") == [
            ("All", 1),
            ("Crude Oil", 1),
        ]


def test_refresh_writes_gzipped_partitions_alongside_uncompressed_ones(
    warehouse, table
):
    tables = {name: table(name, *rows) for name, rows in INPUT_TABLES.items()}
    earlier_payloads = table(
        "provider_payloads", spot_payload(2, "WTI", "2025-11-02", {"2025-10-31": 7})
    )
    ingest_spot_prices(warehouse, earlier_payloads, tables["energy_commodities"])
    WarehouseRefresh(
        warehouse, tables.__getitem__, date(2025, 10, 31), utc("2025-11-10T03:00")
    ).run()
    raw_files = Path(warehouse.path(raw_zone.SPOT_PRICES)).rglob("part-*")
    assert {(path.parent.name, path.suffix) for path in raw_files} == {
        ("day=02", ".json"),
        ("day=03", ".gz"),
    }
    assert values(raw_zone.read_spot_prices(warehouse), "price_value") == [
        (7.0,),
        (8.0,),
        (9.0,),
    ]
