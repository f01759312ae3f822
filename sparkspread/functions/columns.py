"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def is_filled(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty. Null input returns null."""
    return to_column(text) != ""


def is_in(value: ColumnOrName, labels: Iterable[str]) -> Column:
    """Check whether the value exactly matches one of `labels`. Null input returns false."""
    return fill_null(to_column(value).isin(*labels), False)


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to `default`."""
    first_case, *remaining_cases = cases
    expr = F.when(*first_case)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr if default is None else expr.otherwise(default)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the key in a mapping of literals or columns. Null if there is no match."""
    key = to_column(key)
    return case_when((key == name, value) for name, value in mapping.items())
