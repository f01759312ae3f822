"""Tests for price operators against hand-computed cases, and for estimates against exact results."""

import bisect
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest

from sparkspread.operators import indicators, price_quality, price_reports
from sparkspread.operators.price_history import RISK_QUANTILES
from sparkspread.operators.prices import daily_prices, fill_price_gaps
from sparkspread.plans.prices import queries
from sparkspread.plans.registry import load_sql_definition
from sparkspread.sources.tables import read_table
from tests.rows import commodity, price
from tests.support import assert_same_rows, records, run_sql, read_table_rows, values

AS_OF = date(2025, 10, 31)


def make_declining_prices(
    length: int, code: str = "WTI", end_date: date = AS_OF
) -> list[dict]:
    """Generate prices that fall by 0.5 per day and end at 70."""
    return [
        price(code, str(end_date - timedelta(days=days_ago)), 70 + 0.5 * days_ago)
        for days_ago in range(length)
    ]


@pytest.mark.parametrize(
    ("length", "return_pct", "moving_avg", "volatility_pct"),
    [
        (1, None, None, 0.0),
        (19, None, None, 0.0),
        (20, None, 74.75, 0.0),
        (30, None, 74.75, 0.41),
        (31, -17.65, 74.75, 0.41),
    ],
)
def test_indicators_require_sufficient_history(
    table, length, return_pct, moving_avg, volatility_pct
):
    latest = indicators.compute_latest_indicators(
        daily_prices(table("price_series", *make_declining_prices(length)))
    )
    assert values(
        latest, "latest_price", "return_pct", "moving_avg", "volatility_pct"
    ) == [(70.0, return_pct, moving_avg, volatility_pct)]


def test_indicator_window_sizes_are_configurable(table):
    daily = daily_prices(table("price_series", *make_declining_prices(3)))
    result = indicators.with_moving_average(indicators.with_period_return(daily, 2), 2)
    assert values(result, "price_value", "return_pct", "moving_avg") == [
        (70.0, -1.41, 70.25),
        (70.5, None, 70.75),
        (71.0, None, None),
    ]


def test_dashboard_nulls_stale_series_returns_and_ignores_future_prices(table):
    prices = [
        *make_declining_prices(21),
        *make_declining_prices(21, "OLD", AS_OF - timedelta(days=1)),
        price("WTI", "2025-11-01", 999.0),
    ]
    dashboard = price_reports.build_dashboard(
        table("price_series", *prices),
        table("energy_commodities", commodity("WTI")),
        AS_OF,
    )
    assert values(
        dashboard,
        "commodity_name",
        "latest_price",
        "daily_return_pct",
        "return_20d_pct",
    ) == [
        ("OLD", 70.0, None, None),
        ("Wti", 70.0, -0.71, -12.5),
    ]


def test_coefficient_of_variation_is_null_when_mean_is_zero(table):
    prices = table(
        "price_series",
        price("WTI", "2025-10-30", -1.0),
        price("WTI", "2025-10-31", 1.0),
    )
    dashboard = price_reports.build_dashboard(
        prices, table("energy_commodities"), AS_OF
    )
    assert values(dashboard, "coefficient_of_variation_pct", "daily_return_pct") == [
        (None, None)
    ]


def reference_daily_returns(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir, load_sql_definition("daily_returns") + " ORDER BY price_date"
    ).to_pylist()


def test_spikes_match_brute_force(spark, data_dir):
    returns_by_code, expected = defaultdict(list), []
    for row in reference_daily_returns(data_dir):
        prior_returns = returns_by_code[row["commodity_code"]][-20:]
        returns_by_code[row["commodity_code"]].append(row["change"])
        if len(prior_returns) == 20:
            mean = statistics.fmean(prior_returns)
            stddev = (
                statistics.fmean((change - mean) ** 2 for change in prior_returns)
                ** 0.5
            )
            if stddev >= 1e-9 and abs(z_score := (row["change"] - mean) / stddev) > 5:
                expected.append((*row.values(), z_score))
    assert expected
    assert_same_rows(values(queries.price_spikes(spark, data_dir)), expected)


def test_return_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    catalog = read_table_rows(data_dir, "energy_commodities")
    energy_types = {
        entry["code"]: entry["energy_type"]
        for entry in catalog
        if entry["energy_type"] is not None
    }
    groups = defaultdict(list)
    for row in reference_daily_returns(data_dir):
        groups[
            energy_types.get(row["commodity_code"], "Unknown"),
            row["price_date"].replace(day=1),
        ].append(row["change"])
    estimates = records(queries.approx_return_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        returns = sorted(groups[estimate["energy_type"], estimate["month_start"]])
        size = len(returns)
        tolerance = 0.002 * len(returns) + 1
        assert estimate["return_count"] == size
        for name, quantile in RISK_QUANTILES.items():
            min_rank = bisect.bisect_left(returns, estimate[name]) + 1
            max_rank = bisect.bisect_right(returns, estimate[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "price_series"):
        for month in (f"{row['ingested_at']:%Y-%m}", "All"):
            groups[row["source"], month].append(
                (row["commodity_code"], row["price_date"])
            )
    estimates = records(queries.approx_feed_coverage(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        points = groups[estimate["source"], estimate["month"]]
        assert estimate["row_count"] == len(points)
        assert estimate["code_estimate"] == pytest.approx(
            len({code for code, _ in points}), rel=0.05, abs=2
        )
        assert estimate["point_estimate"] == pytest.approx(
            len({point for point in points if point[1]}), rel=0.05, abs=2
        )


def test_feed_coverage_is_unaffected_by_duplicates_and_partitioning(spark, sample_dir):
    prices = read_table(spark, sample_dir("sf0.01"), "price_series")
    baseline = price_quality.estimate_feed_coverage(prices).drop("row_count")
    with_duplicates = price_quality.estimate_feed_coverage(
        prices.union(prices).repartition(7)
    ).drop("row_count")
    assert values(baseline) == values(with_duplicates)


def test_supplementary_prices_fill_exactly_the_dates_missing_from_other_providers(
    spark, data_dir
):
    expected = run_sql(data_dir, load_sql_definition("supplementary_price_ingest"))
    loaded = values(
        queries.supplementary_price_ingest(spark, data_dir), *expected.column_names
    )
    assert any(source == "AlphaVantage" for *_, source, _ in loaded)
    assert_same_rows(loaded, [tuple(row.values()) for row in expected.to_pylist()])


def test_gap_detection_is_exact_with_one_bitmask_per_code_and_month(table):
    priced_dates = ["2025-10-01", "2025-10-31"]
    unpriced_dates = [None, "2024-10-01", "2025-10-02", "2025-10-30", "2025-11-01"]
    primary = table(
        "price_series",
        *(price("A", day, 1.0) for day in priced_dates),
        price("A", "2025-10-02", None),
    )
    supplementary = table(
        "price_series",
        *(price("A", day, 2.0) for day in priced_dates + unpriced_dates),
        price("B", priced_dates[0], 2.0),
    )
    filled = fill_price_gaps(primary, supplementary)
    added = filled.filter("price_value = 2").selectExpr(
        "commodity_code", "string(price_date)"
    )
    assert values(added) == [
        *(("A", day) for day in unpriced_dates),
        ("B", priced_dates[0]),
    ]
    assert "partial_bit_or" in filled._jdf.queryExecution().executedPlan().toString()
