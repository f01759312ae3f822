"""Tests for models against brute-force references and holdout data, including data leakage checks."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkspread.models.clusters import cluster_profiles
from sparkspread.models.demand import forecast_consumption
from sparkspread.models.direction import predict_up_probabilities
from sparkspread.models.peers import find_correlated_peers
from sparkspread.models.profiles import build_return_profiles
from sparkspread.operators.prices import daily_prices
from sparkspread.plans import defaults
from sparkspread.plans.models import queries
from sparkspread.plans.registry import load_sql_definition
from sparkspread.sources.tables import read_table
from tests.rows import balance
from tests.support import assert_same_rows, run_sql, values


def compute_roc_auc(predictions: list[tuple]) -> float:
    labeled = pd.DataFrame(
        [row[-2:] for row in predictions if row[-1] is not None],
        columns=["score", "happened"],
    )
    n_pos = labeled.happened.sum()
    return (labeled.score.rank()[labeled.happened].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labeled) - n_pos)
    )


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def center_and_normalize(vector: np.ndarray) -> np.ndarray:
    return (vector - vector.mean()) / np.linalg.norm(vector - vector.mean())


def reference_profiles(folder: str) -> dict[str, np.ndarray]:
    weekdays = list(pd.bdate_range(date(2025, 8, 1), defaults.REPORT_DATE).date)
    returns = defaultdict(dict)
    for code, day, _, daily_return in fetch_sql_rows(
        folder, load_sql_definition("daily_returns")
    ):
        if day in weekdays:
            returns[code][day] = daily_return
    vectors = {
        code: np.array([by_day.get(day, 0.0) for day in weekdays])
        for code, by_day in returns.items()
    }
    return {
        code: center_and_normalize(vector)
        for code, vector in vectors.items()
        if len(returns[code]) >= 40 and np.ptp(vector)
    }


def test_score_weights_match_numpy(spark, data_dir):
    sql = f"SELECT 1, supply, momentum, politics, season, outcome FROM ({load_sql_definition('request_outcomes')})"
    examples = np.array(fetch_sql_rows(data_dir, sql + " WHERE outcome IS NOT NULL"))
    coefficients = np.linalg.lstsq(examples[:, :-1], examples[:, -1].clip(-50, 50))[
        0
    ].tolist()
    terms = [
        "intercept",
        "supply_demand_score",
        "price_momentum_score",
        "geopolitical_score",
        "seasonal_score",
    ]
    expected = [
        (*term, len(examples))
        for term in zip(terms, coefficients, [None, 0.30, 0.25, 0.25, 0.20])
    ]
    assert_same_rows(values(queries.score_weight_fit(spark, data_dir)), expected)


def test_direction_model_keys_and_labels_match_sql(spark, data_dir):
    expected_sql = f"""SELECT commodity_code, price_date,
                          lead(price_value, 5) OVER (PARTITION BY commodity_code ORDER BY price_date) > price_value
                   FROM ({load_sql_definition("daily_prices")}) WHERE price_date >= '2025-05-01'"""
    predictions = values(queries.price_direction_model(spark, data_dir))
    assert_same_rows(
        [(code, day, label) for code, day, _, label in predictions],
        fetch_sql_rows(data_dir, expected_sql),
    )
    assert all(0 <= probability <= 1 for _, _, probability, _ in predictions)


def test_direction_model_beats_random_baseline_without_leakage(spark, sample_dir):
    prices = read_table(spark, sample_dir("sf0.01"), "price_series")
    cutoff = date(2025, 5, 2)
    predictions = values(
        predict_up_probabilities(daily_prices(prices), defaults.DIRECTION_TRAIN_END)
    )
    assert compute_roc_auc(predictions) >= 0.56
    truncated_prices = daily_prices(
        prices.where(F.col("price_date") <= cutoff).repartition(5)
    )
    truncated_predictions = values(
        predict_up_probabilities(truncated_prices, defaults.DIRECTION_TRAIN_END)
    )
    assert [row[:3] for row in truncated_predictions] == [
        row[:3] for row in predictions if row[1] <= cutoff
    ]


def test_demand_forecast_keys_baseline_and_actuals_match_sql(spark, data_dir):
    expected_sql = f"""WITH weeks AS (FROM ({load_sql_definition("balance_table_load")}) WHERE consumption_mbd > 0)
                   SELECT commodity_code, date, naive, consumption_mbd FROM weeks JOIN (
                       SELECT commodity_code, arg_max(consumption_mbd, date) AS naive FROM weeks
                       WHERE date <= '2025-08-08' GROUP BY 1 HAVING count(*) >= 52) USING (commodity_code)
                   WHERE date BETWEEN '2025-08-09' AND '2025-11-07'"""
    forecasts = values(queries.demand_forecast(spark, data_dir))
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in forecasts],
        fetch_sql_rows(data_dir, expected_sql),
    )
    assert all(0 <= row[2] < math.inf for row in forecasts)


def test_demand_forecast_halves_naive_error_without_leakage(spark, sample_dir):
    reports = read_table(spark, sample_dir("sf0.01"), "supply_demand_balance")
    cutoff = defaults.DEMAND_TRAIN_END
    forecasts = values(forecast_consumption(reports, cutoff))
    forecast, naive, actual = np.array([row[2:] for row in forecasts]).T
    assert np.abs(forecast - actual).sum() <= 0.5 * np.abs(naive - actual).sum()
    doubled_holdout = F.when(F.col("date") > cutoff, 2).otherwise(1) * F.col(
        "consumption_mbd"
    )
    perturbed_forecasts = values(
        forecast_consumption(
            reports.withColumn("consumption_mbd", doubled_holdout), cutoff
        )
    )
    assert_same_rows(
        [row[:3] for row in perturbed_forecasts], [row[:3] for row in forecasts]
    )


def test_demand_forecast_is_robust_to_outlier_in_wrong_units(table):
    cutoff = defaults.DEMAND_TRAIN_END
    weeks = range(-103, 14)
    demand = {week: 10 + 2 * math.sin(week / 52.18 * math.tau) for week in weeks} | {
        -40: 10_000.0
    }
    reports = [
        balance(
            week,
            "WTI",
            str(cutoff + timedelta(weeks=week)),
            consumption_mbd=demand[week],
        )
        for week in weeks
    ]
    forecasts = forecast_consumption(table("supply_demand_balance", *reports), cutoff)
    forecast, actual = zip(*values(forecasts, "forecast_mbd", "actual_mbd"))
    assert len(forecast) == 13
    assert forecast == pytest.approx(actual, rel=0.01)


def test_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    profiles = reference_profiles(data_dir)
    codes, clusters, distances = map(
        np.array, zip(*values(queries.commodity_clusters(spark, data_dir)))
    )
    assert list(codes) == sorted(profiles)
    assert set(clusters) <= set(range(8))
    vectors = np.array([profiles[code] for code in codes])
    centroid_dists = {
        k: np.linalg.norm(vectors - vectors[clusters == k].mean(axis=0), axis=1)
        for k in set(clusters)
    }
    assert distances == pytest.approx(
        [centroid_dists[k][i] for i, k in enumerate(clusters)], abs=1e-9
    )
    assert (
        np.mean(distances <= np.min(list(centroid_dists.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert (distances**2).sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    prices = read_table(spark, sample_dir("sf0.01"), "price_series")
    profiles = build_return_profiles(prices, date(2025, 8, 1), defaults.REPORT_DATE)
    assert_same_rows(
        values(cluster_profiles(profiles.repartition(7))),
        values(cluster_profiles(profiles)),
    )


def test_peers_match_brute_force_for_small_energy_types(spark, data_dir):
    types = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT code, energy_type FROM energy_commodities WHERE energy_type IS NOT NULL",
        )
    )
    profiles = {
        code: profile
        for code, profile in reference_profiles(data_dir).items()
        if code in types
    }
    expected = []
    for code, profile in profiles.items():
        corrs = [
            float(profile @ profiles[peer])
            for peer in profiles
            if peer != code and types[peer] == types[code]
        ]
        expected += [
            (code, rank, corr)
            for rank, corr in enumerate(sorted(corrs, reverse=True)[:3], 1)
        ]
    actual = values(queries.approx_correlated_peers(spark, data_dir))
    assert_same_rows([(code, rank, corr) for code, rank, _, corr in actual], expected)
    assert all(
        corr == pytest.approx(profiles[code] @ profiles[peer])
        for code, _, peer, corr in actual
    )


def test_peers_are_near_optimal_when_energy_type_spans_many_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal(66) + rng.standard_normal((6_000, 66))
    # A third of the codes are duplicates of one series.
    vectors[:2_000] = vectors[0]
    vectors = np.array([center_and_normalize(vector) for vector in vectors])
    profiles = spark.createDataFrame(
        [(str(code), vector.tolist()) for code, vector in enumerate(vectors)],
        ["commodity_code", "profile"],
    )
    catalog = profiles.selectExpr("commodity_code AS code", "'Coal' AS energy_type")
    actual = values(find_correlated_peers(profiles, catalog, block_size=200))
    assert (
        len({(code, peer) for code, _, peer, _ in actual if code != peer})
        == len(actual)
        == 3 * len(vectors)
    )
    exact_top3_mean = np.sort(vectors @ vectors.T, axis=1)[:, -4:-1].mean()
    assert np.mean([row[3] for row in actual]) >= exact_top3_mean - 0.02
