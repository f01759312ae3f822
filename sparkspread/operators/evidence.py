"""Signals computed entirely from recent stored data, with a confidence score based on data availability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import COMPONENT_WEIGHTS, NEUTRAL_SCORE, SCORES
from sparkspread.functions.balances import stock_cover_days
from sparkspread.functions.columns import is_in
from sparkspread.functions.dates import timestamp_in_lookback, date_in_lookback
from sparkspread.functions.numeric import sum_columns, is_finite, round_half_away
from sparkspread.operators.balances import get_latest_balances
from sparkspread.operators.hot_keys import get_max_row_per_key
from sparkspread.operators.indicators import compute_latest_indicators
from sparkspread.operators.prices import build_daily_history
from sparkspread.operators.signals import with_scores

# Maps each season flag to the energy types with higher demand in that season, and its months.
SEASONS = {
    "is_driving_season": (("Crude Oil", "Gasoline"), (4, 5, 6, 7, 8, 9)),
    "is_heating_season": (("Natural Gas", "Heating Oil"), (10, 11, 12, 1, 2, 3)),
}

# Data source for each score component. The seasonal component needs none.
SOURCES = {
    "supply_demand_score": "balances",
    "price_momentum_score": "prices",
    "geopolitical_score": "requests",
}

# Neutral defaults for a missing balance metric, chosen to fall outside every scoring band. The
# scorecard's own default for utilization would count as a tight market.
_SUPPLY_DEFAULTS = {"utilization_pct": 80.0, "inventory_days": 40.0}

# Maximum age, in days, of the latest price and of a geopolitical estimate.
_PRICE_AGE, _ESTIMATE_AGE = 7, 30


def evidenced_signals(
    catalog: DataFrame,
    price_records: DataFrame,
    reports: DataFrame,
    requests: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute one signal per catalog code as of a date, with its `confidence_score` and `data_sources`.

    A component without recent data gets a neutral score, and its weight is subtracted from the confidence.
    """
    inputs_by_source = {
        "balances": _get_supply_inputs(reports, as_of),
        "prices": _get_momentum_inputs(price_records, as_of),
        "requests": _get_geopolitical_inputs(requests, as_of),
    }
    season_flags = (
        (is_in("energy_type", energy_types) & F.lit(as_of.month in months)).alias(
            season
        )
        for season, (energy_types, months) in SEASONS.items()
    )
    inputs = catalog.select(
        F.col("code").alias("commodity_code"),
        F.lit(as_of.month).alias("month"),
        *season_flags,
    )
    for source, source_inputs in inputs_by_source.items():
        inputs = inputs.join(
            source_inputs.withColumn(source, F.lit(source)), "commodity_code", "left"
        )

    neutral_overrides = {
        component: F.when(F.isnull(source), NEUTRAL_SCORE)
        for component, source in SOURCES.items()
    }
    missing_weight = sum_columns(
        F.isnull(source).cast("int") * COMPONENT_WEIGHTS[component]
        for component, source in SOURCES.items()
    )
    return with_scores(inputs.withColumns(neutral_overrides)).select(
        "commodity_code",
        *SCORES,
        "signal_rating",
        round_half_away(1 - missing_weight).alias("confidence_score"),
        F.array_compact(F.array(*inputs_by_source)).alias("data_sources"),
    )


def _get_supply_inputs(reports: DataFrame, as_of: date) -> DataFrame:
    latest_balances = get_latest_balances(
        reports, as_of, "utilization_pct", "inventory_mmbl", "consumption_mbd"
    )
    metrics = latest_balances.select(
        "commodity_code", "utilization_pct", stock_cover_days().alias("inventory_days")
    )
    return metrics.dropna(how="all", subset=list(_SUPPLY_DEFAULTS)).fillna(
        _SUPPLY_DEFAULTS
    )


def _get_momentum_inputs(price_records: DataFrame, as_of: date) -> DataFrame:
    return (
        compute_latest_indicators(
            build_daily_history(price_records.filter(F.col("price_date") <= as_of))
        )
        .filter(
            date_in_lookback("latest_date", as_of, _PRICE_AGE)
            & F.isnotnull("return_pct")
        )
        .selectExpr(
            "commodity_code", "return_pct AS return_30d", "volatility_pct AS volatility"
        )
    )


def _get_geopolitical_inputs(requests: DataFrame, as_of: date) -> DataFrame:
    """Return each commodity's latest complete geopolitical estimate from recent scoring requests."""
    metric_columns = ("geopolitical_risk", "opec_compliance")
    order_columns = ("requested_at", "request_id")
    recent_requests = requests.filter(
        timestamp_in_lookback("requested_at", as_of, _ESTIMATE_AGE)
    )
    complete_requests = recent_requests.filter(
        is_finite("geopolitical_risk") & is_finite("opec_compliance")
    )
    return get_max_row_per_key(
        complete_requests.select("commodity_code", *order_columns, *metric_columns),
        ["commodity_code"],
        order_columns,
    ).drop(*order_columns)
