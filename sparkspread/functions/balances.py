"""Column expressions for weekly supply and demand balance metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkspread.functions.columns import ColumnOrName, to_column, case_when

# Exclusive upper bound on days of stock cover for each risk class.
COVER_THRESHOLD_DAYS = {"Critical": 20, "Low": 30, "Adequate": 50}


def implied_balance() -> Column:
    """Compute supply minus demand in million barrels per day. Null if any term is null."""
    return F.expr("production_mbd - consumption_mbd + imports_mbd - exports_mbd")


def stock_cover_days(without_demand: float | None = None) -> Column:
    """Compute days of stock cover, falling back to `without_demand` if consumption is null or not positive."""
    consumption = F.col("consumption_mbd")
    return F.when(consumption > 0, F.col("inventory_mmbl") / consumption).otherwise(
        without_demand
    )


def drawdown_risk(cover_days: ColumnOrName) -> Column:
    """Classify drawdown risk from unrounded days of stock cover. Null cover is classified as 'Comfortable'."""
    cover_days = to_column(cover_days)
    return case_when(
        ((cover_days < limit, risk) for risk, limit in COVER_THRESHOLD_DAYS.items()),
        "Comfortable",
    )
