"""The three views that SQL users query by name."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkspread.operators.balances import compute_fundamentals
from sparkspread.operators.infrastructure import build_disruption_monitor
from sparkspread.operators.price_reports import build_dashboard

DASHBOARD_VIEW = "energy_price_dashboard_v"
FUNDAMENTALS_VIEW = "supply_demand_fundamentals_v"
DISRUPTION_VIEW = "infrastructure_disruption_v"

_MARKET_OVERVIEW_SQL = f"""
WITH newest_risk AS (
    SELECT commodity_code, max(struct(date, drawdown_risk)).drawdown_risk AS drawdown_risk
    FROM {FUNDAMENTALS_VIEW}
    WHERE date <= :as_of
    GROUP BY commodity_code
),
markets AS (
    SELECT energy_type,
           count(*) AS priced_codes,
           count_if(daily_return_pct > 0) AS rising_codes,
           count_if(drawdown_risk IN ('Critical', 'Low')) AS tight_codes
    FROM {DASHBOARD_VIEW} LEFT JOIN newest_risk USING (commodity_code)
    GROUP BY energy_type
),
outages AS (
    SELECT commodity AS energy_type, count(*) AS assets, sum(estimated_offline_bpd) AS offline_bpd
    FROM {DISRUPTION_VIEW}
    WHERE is_disrupted
    GROUP BY commodity
)
SELECT energy_type, priced_codes, rising_codes, tight_codes,
       coalesce(assets, 0) AS disrupted_assets,
       coalesce(offline_bpd, 0) AS estimated_offline_bpd
FROM markets LEFT JOIN outages USING (energy_type)
"""


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view of `df` and return the DataFrame."""
    df.createOrReplaceTempView(view_name)
    return df


def register_views(load_table: Callable[[str], DataFrame], as_of: date) -> None:
    """Register all three views, using `load_table` to read the input tables by name."""
    catalog = load_table("energy_commodities")
    register_temp_view(
        build_dashboard(load_table("price_series"), catalog, as_of), DASHBOARD_VIEW
    )
    register_temp_view(
        compute_fundamentals(load_table("supply_demand_balance"), catalog),
        FUNDAMENTALS_VIEW,
    )
    register_temp_view(
        build_disruption_monitor(
            load_table("pipe_snapshots"), load_table("refinery_snapshots")
        ),
        DISRUPTION_VIEW,
    )


def build_market_overview(spark: SparkSession, as_of: date) -> DataFrame:
    """Summarize prices, low inventories and outages by energy type from the three registered views."""
    return spark.sql(_MARKET_OVERVIEW_SQL, args={"as_of": as_of})
