"""Test queries on small synthetic datasets against manually calculated results."""

import json
from datetime import date, timedelta

import pytest

from sparkspread.plans.registry import discover_queries
from tests.rows import (
    balance,
    commodity,
    pipe,
    price,
    refinery,
    scoring_request,
    spot_payload,
)
from tests.support import assert_same_rows, utc, values, write_tables

QUERIES = discover_queries()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects its rows in order."""

    def run_query(
        query_name: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        return values(
            QUERIES[query_name](
                spark, write_tables(tmp_path, **tables), **(options or {})
            )
        )

    return run_query


def october_date(day: int) -> date:
    return date(2025, 10, 1) + timedelta(day - 1)


def make_price_series(
    code: str,
    prices: list[float | None],
    first: date = october_date(1),
    step_days: int = 1,
) -> list[dict]:
    dates = (first + timedelta(index * step_days) for index in range(len(prices)))
    return [price(code, str(day), value) for day, value in zip(dates, prices)]


def test_detects_sub_cent_moving_average_crossovers(ask):
    # The moving averages are 1.998 and 1.9995 on Oct 20, 2.002 and 2.0005 on Oct 21, and both 2 on Oct 22.
    prices = make_price_series("HH", [2.0] * 19 + [1.99, 2.02, 1.99, 1.99])
    assert ask("moving_average_crossovers", price_series=prices) == [
        ("HH", october_date(21), "up", 2.0, 2.0),
        ("HH", october_date(23), "down", 2.0, 2.0),
    ]


def test_drawdown_peaks_exclude_tenfold_price_outliers(ask):
    prices = make_price_series(
        "WTI", [500.0, 50.0, 40.0, 400.0, 45.0, 60.0, 600.0, 610.0, 60.0, 45.0]
    )
    assert ask("price_drawdowns", price_series=prices) == [
        ("WTI", october_date(3), 50.0, october_date(3), 40.0, 20.0, october_date(6), 1),
        ("WTI", october_date(10), 60.0, october_date(10), 45.0, 25.0, None, 0),
    ]


def test_refetch_plan_counts_weekend_gaps_only_for_electricity(ask):
    catalog = [
        commodity("POWER", energy_type="Electricity"),
        commodity("WTI", energy_type="Crude Oil"),
    ]
    # Oct 4-5 is a weekend; Oct 10-13 runs from Friday to Monday.
    daily_prices = [
        None if day in (4, 5, 10, 11, 12, 13) else 1.0 for day in range(1, 32)
    ]
    prices = make_price_series("POWER", daily_prices) + make_price_series(
        "WTI", daily_prices
    )
    assert ask(
        "price_refetch_plan", energy_commodities=catalog, price_series=prices
    ) == [
        ("POWER", "S.POWER", october_date(4), october_date(5), 2),
        ("POWER", "S.POWER", october_date(10), october_date(13), 4),
        ("WTI", "S.WTI", october_date(10), october_date(13), 2),
    ]


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (3, []),
        (10, [("Crude Oil", 1, 500_000.0, 1, 1e6, 2.0)]),
        (17, [("Crude Oil", 1, 100_000.0, 1, 3e6, 30.0)]),
    ],
)
def test_outages_and_spare_capacity_use_same_as_of_date(ask, day, expected):
    tables = {
        "energy_commodities": [commodity("WTI", energy_type="Crude Oil")],
        "pipe_snapshots": [
            pipe(1, "P", "2025-10-06", "Shutdown", capacity_bpd=500_000.0),
            pipe(2, "P", "2025-10-13", "Operational", capacity_bpd=500_000.0),
        ],
        "refinery_snapshots": [
            refinery(1, "R", "2025-10-13", "Maintenance", capacity_bpd=200_000.0)
        ],
        "supply_demand_balance": [
            balance(1, "WTI", "2025-10-03", spare_capacity_mbd=1.0),
            balance(2, "WTI", "2025-10-17", spare_capacity_mbd=3.0),
        ],
    }
    assert (
        ask("spare_capacity_cover", {"as_of": october_date(day)}, **tables) == expected
    )


def test_signals_score_weekly_momentum_and_partial_balance_reports(ask):
    # A rise from 70 to 100 over 30 weeks is a 42.86% return; 10 days of cover add 20 points and utilization adds 0.
    weekly_prices = make_price_series(
        "WEEKLY",
        [70.0 + week for week in range(31)],
        october_date(31) - timedelta(weeks=30),
        step_days=7,
    )
    low_cover = balance(
        1, "TIGHT", "2025-10-31", consumption_mbd=1.0, inventory_mmbl=10.0
    )
    catalog = [commodity("WEEKLY"), commodity("TIGHT")]
    tables = {
        "energy_commodities": catalog,
        "price_series": weekly_prices,
        "supply_demand_balance": [low_cover],
    }
    assert ask("evidenced_signals", **tables) == [
        ("TIGHT", 70.0, 50.0, 50.0, 55.0, 57.0, "Hold", 0.5, ["balances"]),
        ("WEEKLY", 50.0, 80.0, 50.0, 55.0, 58.5, "Hold", 0.45, ["prices"]),
    ]


def test_inventory_reconciliation_retains_non_comparable_weeks(ask):
    weekly_inventory = [
        (3, 100.0, 1.0),
        (9, 103.0, 2.5),
        (24, 90.0, -1.0),
        (31, None, 4.0),
    ]
    reports = [
        balance(
            day,
            "A",
            str(october_date(day)),
            inventory_mmbl=inventory,
            inventory_change_mmbl=reported_change,
        )
        for day, inventory, reported_change in weekly_inventory
    ]
    assert ask("inventory_reconciliation", supply_demand_balance=reports) == [
        ("A", october_date(3), 1.0, None, None),
        ("A", october_date(9), 2.5, 3.0, 0.5),
        ("A", october_date(24), -1.0, None, None),
        ("A", october_date(31), 4.0, None, None),
    ]


def test_revision_impact_reports_balance_and_risk_changes(ask):
    flows = {"consumption_mbd": 10.0, "imports_mbd": 1.0, "exports_mbd": 2.0}
    reports = [
        balance(
            1,
            "A",
            "2025-10-03",
            "2025-10-04",
            production_mbd=12.0,
            inventory_mmbl=310.0,
            **flows,
        ),
        balance(
            2,
            "A",
            "2025-10-03",
            "2025-10-20",
            production_mbd=10.5,
            inventory_mmbl=290.0,
            **flows,
        ),
        *[balance(3, "A", "2025-10-10", **flows)] * 2,
    ]
    assert ask("balance_revision_impact", supply_demand_balance=reports) == [
        (
            "A",
            october_date(3),
            utc("2025-10-04"),
            utc("2025-10-20"),
            -1.5,
            "Adequate",
            "Low",
        )
    ]


def test_four_week_average_balance_uses_28_day_window(spark, tmp_path):
    zero_flows = dict.fromkeys(("consumption_mbd", "imports_mbd", "exports_mbd"), 0.0)
    production_by_day = {1: 2.0, 8: 4.0, 29: 9.0, 30: 7.0}
    reports = [
        balance(day, "A", str(october_date(day)), production_mbd=mbd, **zero_flows)
        for day, mbd in production_by_day.items()
    ]
    result = QUERIES["supply_demand_fundamentals"](
        spark, write_tables(tmp_path, supply_demand_balance=reports)
    )
    assert [
        deviation for _, deviation in values(result, "date", "balance_vs_4w_avg_mbd")
    ] == [2.0, 2.0, 6.0, 0.5]


def test_reliability_counts_ongoing_outage_but_excludes_its_duration(ask):
    statuses = [
        "Shutdown",
        "Reduced Flow",
        "Operational",
        "Operational",
        "Force Majeure",
    ]
    snapshots = [
        pipe(week, "P", str(october_date(6 + 7 * week)), status)
        for week, status in enumerate(statuses)
    ]
    assert ask("asset_reliability", pipe_snapshots=snapshots) == [
        ("Pipeline", "P", 5, 0.4, 2, 14.0, october_date(34))
    ]


def test_hub_supply_dependence_counts_only_inbound_pipelines(ask):
    pipelines = [
        ("A", "H", 300.0, "Operational"),
        ("B", "H", 100.0, "Shutdown"),
        ("H", "H", 900.0, "Shutdown"),
    ]
    snapshots = [
        pipe(
            n,
            f"P{n}",
            "2025-10-06",
            status,
            origin=origin,
            destination=destination,
            capacity_bpd=capacity,
        )
        for n, (origin, destination, capacity, status) in enumerate(pipelines)
    ]
    assert ask("hub_supply_dependence", pipe_snapshots=snapshots) == [
        ("Crude Oil", "H", 2, 400.0, 100.0, 0.75)
    ]


def test_crack_spread_uses_3_2_1_ratio(ask):
    prices = (
        make_price_series("WTI", [70.0, 71.0])
        + make_price_series("RBOB", [2.0, 2.0])
        + make_price_series("HO", [2.5])
    )
    catalog = [commodity("WTI", energy_type="Crude Oil")]
    margins = ask("crack_spread", energy_commodities=catalog, price_series=prices)
    assert margins == [("WTI", october_date(1), 70.0, 91.0, 21.0)]


def test_defect_rates_use_all_provider_rows_as_denominator(ask):
    prices = [*make_price_series("A", [1.0, None, None, -1.0]), price("A", None, None)]
    assert ask("price_defect_rates", price_series=prices) == [
        ("EIA", october_date(32), "missing_date", 1, 0.2),
        ("EIA", october_date(32), "missing_price", 2, 0.4),
    ]


def test_overridden_input_does_not_influence_rating(ask):
    requests = [
        scoring_request(n, inventory_days=10.0, supply_demand_score=override)
        for n, override in enumerate([None, 100.0])
    ]
    nonzero_influences = [
        row for row in ask("rating_influences", market_inputs=requests) if row[-1]
    ]
    assert_same_rows(
        nonzero_influences,
        [
            ("Buy", "inventory_days", 2, 1, 0, 3.0),
            ("Buy", "utilization_pct", 2, 1, 0, 4.5),
        ],
    )


def test_point_in_time_lookup_uses_only_prices_ingested_by_request_time(ask):
    prices = [
        price("WTI", "2025-10-01", 70.0, seen="2025-10-02"),
        price("WTI", "2025-10-01", 72.0, seen="2025-10-05"),
    ]
    requests = [scoring_request(day, at=f"2025-10-0{day}") for day in (1, 2, 6)]
    assert ask("prices_as_known", price_series=prices, market_inputs=requests) == [
        (1, "WTI", None, None, None, None),
        (2, "WTI", october_date(1), 70.0, 72.0, True),
        (6, "WTI", october_date(1), 72.0, 72.0, False),
    ]


def test_petroleum_rows_keep_all_periods_and_summary_keeps_latest(ask):
    monthly_values = {"2025-09": "13.5", "2025-08": "NA"}
    payloads = [
        spot_payload(
            1,
            "A",
            "2025-10-09",
            monthly_values,
            feed="eia_petroleum",
            frequency="monthly",
        ),
        spot_payload(
            2,
            "B",
            "2025-10-09",
            {"2025-10-03": 13.2, "2025-09-26": 13.1},
            feed="eia_summary",
        ),
    ]
    assert ask("petroleum_rows", provider_payloads=payloads * 2) == [
        (1, 0, "S.A", "monthly", "2025-09", 13.5),
        (1, 1, "S.A", "monthly", "2025-08", None),
    ]
    assert ask("petroleum_summary_load", provider_payloads=payloads * 2) == [
        (
            2,
            "SD_WTI_2025-10-03_2025-10-03",
            "WTI",
            "2025-10-03",
            october_date(3),
            13.2,
            *[0.0] * 7,
        )
    ]
