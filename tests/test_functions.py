"""Tests for column expressions against hand-calculated values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkspread.functions import assets, balances, dates, identifiers, numeric
from tests.support import records, utc


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on a single row with the given column values."""

    def evaluate_expression(expression, **columns):
        df = spark.range(1).withColumns(
            {name: F.lit(value) for name, value in columns.items()}
        )
        return records(df.select(expression.alias("value")))[0]["value"]

    return evaluate_expression


@pytest.mark.parametrize(
    ("value", "rounded"),
    [
        (2.675, 2.68),
        (1.005, 1.01),
        (0.125, 0.13),
        (-0.125, -0.13),
        (0.124999, 0.12),
        (123_456_788.125, 123_456_788.13),
        (1e20, 1e20),
        (math.inf, math.inf),
    ],
)
def test_rounds_half_away_from_zero(evaluate, value, rounded):
    assert evaluate(numeric.round_half_away("x"), x=value) == rounded


def test_rounding_never_returns_negative_zero(evaluate):
    assert math.copysign(1, evaluate(numeric.round_half_away("x"), x=-0.001)) == 1
    assert math.copysign(1, evaluate(numeric.round_half_even("x"), x=-0.4)) == 1


def test_clamp_preserves_null(evaluate):
    assert [
        evaluate(numeric.clamp("x", 0.0, 1.0), x=x) for x in (None, -2.0, 0.5, 2.0)
    ] == [None, 0.0, 0.5, 1.0]


@pytest.mark.parametrize(
    "text",
    ["2025-02-30", "2025-03", "2025-3-1", "2025-03-01 ", "2025-03-01\n", "0000-01-01"],
)
def test_parse_date_returns_null_for_invalid_or_partial_dates(evaluate, text):
    assert evaluate(dates.parse_date("x"), x=text) is None


@pytest.mark.parametrize(
    "text",
    ["2025-03-09T02:30:00", "2025-11-02T04:00:59.999999", "1969-12-31T23:59:59.5"],
)
def test_timestamp_functions_use_utc_across_dst_transitions(evaluate, text):
    timestamp = utc(text)
    assert evaluate(dates.utc_date("x"), x=timestamp) == timestamp.date()
    assert evaluate(dates.utc_hour("x"), x=timestamp) == timestamp.replace(
        minute=0, second=0, microsecond=0
    )
    assert (
        evaluate(dates.format_utc_timestamp("x"), x=timestamp)
        == f"{timestamp:%Y%m%d_%H%M%S}"
    )


def test_lookback_bounds_are_inclusive(evaluate):
    in_lookback = dates.date_in_lookback("x", date(2025, 10, 31), 30)
    days = [date(2025, 9, 30), date(2025, 10, 1), date(2025, 10, 31), date(2025, 11, 1)]
    assert [evaluate(in_lookback, x=day) for day in days] == [False, True, True, False]


def test_generated_ids(evaluate):
    assert evaluate(identifiers.commodity_id("code"), code="WTI") == "NRG_WTI"
    assert evaluate(identifiers.series_id("code"), code="WTI") == "PS_WTI"
    assert evaluate(identifiers.pipe_id("name"), name="Far North") == "PIPE_Far_North"
    assert (
        evaluate(
            identifiers.refinery_id("name", "area"), name="Old Works", area="Bay Side"
        )
        == "REF_Old_Works_Bay Side"
    )
    assert evaluate(identifiers.refinery_id("name", "area"), name="", area="") == "REF"
    assert (
        evaluate(
            identifiers.balance_id("code", "period", "day"),
            code="WTI",
            period="",
            day="",
        )
        == "SD_WTI"
    )
    assert (
        evaluate(
            identifiers.signal_id("code", "at"), code="", at=utc("2025-03-01T07:00")
        )
        == "signal_20250301_070000"
    )


def test_implied_balance(evaluate):
    flows = {
        "production_mbd": 80.0,
        "consumption_mbd": 100.0,
        "imports_mbd": 8.0,
        "exports_mbd": 3.0,
    }
    assert evaluate(balances.implied_balance(), **flows) == -15.0


@pytest.mark.parametrize(
    ("inventory", "risk"),
    [
        (1_996.0, "Critical"),
        (2_000.0, "Low"),
        (3_000.0, "Adequate"),
        (5_000.0, "Comfortable"),
        (None, "Comfortable"),
    ],
)
def test_drawdown_risk_uses_unrounded_cover_days(evaluate, inventory, risk):
    cover_days = balances.stock_cover_days()
    assert (
        evaluate(
            balances.drawdown_risk(cover_days),
            inventory_mmbl=inventory,
            consumption_mbd=100.0,
        )
        == risk
    )


def test_drawdown_risk_for_zero_demand_is_configurable(evaluate):
    stocks = {"inventory_mmbl": 1_000.0, "consumption_mbd": 0.0}
    assert (
        evaluate(
            balances.drawdown_risk(balances.stock_cover_days(without_demand=0.0)),
            **stocks,
        )
        == "Critical"
    )
    assert (
        evaluate(balances.drawdown_risk(balances.stock_cover_days()), **stocks)
        == "Comfortable"
    )


@pytest.mark.parametrize(
    ("status", "disrupted", "lost"),
    [
        ("Operational", False, 0),
        ("Reduced Flow", True, 90_000),
        ("Shutdown", True, 590_000),
        ("Force Majeure", True, 590_000),
        ("Planned Maintenance", False, 0),
        (None, False, 0),
    ],
)
def test_pipe_formulas(evaluate, status, disrupted, lost):
    pipe = {"status": status, "capacity_bpd": 590_000.0, "current_flow_bpd": 500_000.0}
    assert evaluate(assets.pipe_utilization_pct(), **pipe) == 84.7
    assert evaluate(assets.pipe_is_disrupted(), **pipe) is disrupted
    assert evaluate(assets.pipe_offline_estimate(), **pipe) == lost


@pytest.mark.parametrize(
    ("status", "disrupted", "lost"),
    [
        ("Operating", False, 0),
        ("Maintenance", True, 300_000),
        ("Shutdown", True, 600_000),
        ("Idle", False, 0),
    ],
)
def test_refinery_formulas(evaluate, status, disrupted, lost):
    refinery = {"status": status, "capacity_bpd": 600_000.0, "utilization_pct": 90.0}
    assert evaluate(assets.refinery_throughput(), **refinery) == 540_000
    assert evaluate(assets.refinery_is_disrupted(), **refinery) is disrupted
    assert evaluate(assets.refinery_offline_estimate(), **refinery) == lost
