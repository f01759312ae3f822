"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkspread.domain import TRADING_DAYS_PER_YEAR
from sparkspread.functions.columns import ColumnOrName, to_column

# Differences below this threshold are treated as floating-point error.
TOLERANCE = 1e-9

# At or above this magnitude, a double has too few fractional bits to round reliably.
_ROUNDING_LIMIT = 2.0**49

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string with optional sign, exponent and surrounding spaces as a double. Null if invalid.

    A plain cast would also accept 'NaN', 'inf' and '28d'.
    """
    text = to_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_half_away(value: ColumnOrName, digits: int = 2) -> Column:
    """Round to `digits` decimal places. Values within TOLERANCE of a tie round away from zero.

    The tolerance makes a rounded mean independent of summation order, and therefore of
    partitioning. Adding 0.0 normalizes negative zero.
    """
    value, scale = to_column(value), 10.0**digits
    # In the tens of millions, TOLERANCE is lost to double precision, so raise the scale by one ULP to break ties.
    scaled = (value + F.signum(value) * TOLERANCE) * math.nextafter(scale, math.inf)
    return F.when(
        F.abs(value) < _ROUNDING_LIMIT / scale, F.rint(scaled) / scale + 0.0
    ).otherwise(value)


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest whole number, with ties to even."""
    return F.rint(value) + 0.0


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike `least`, this preserves nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def simple_return(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the fractional change from `base` to `price`. Null unless the base is positive."""
    base = to_column(base)
    return F.when(base > 0, (to_column(price) - base) / base)


def percent_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the percentage change from `base` to `price`. Null unless the base is positive."""
    return simple_return(price, base) * 100


def positive_percent_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the percentage change from `base` to `price`. Null unless both are positive."""
    return F.when(to_column(price) > 0, percent_change(price, base))


def annualized_pct(daily_stddev: ColumnOrName) -> Column:
    """Annualize a daily standard deviation over a trading year and express it as a percentage."""
    return to_column(daily_stddev) * math.sqrt(TRADING_DAYS_PER_YEAR) * 100
