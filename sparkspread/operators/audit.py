"""Completeness of stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and non-finite numbers for every column, from one pass over each table."""
    return reduce(
        DataFrame.unionByName,
        (_audit_table(name, rows) for name, rows in tables.items()),
    )


def _audit_table(table_name: str, rows: DataFrame) -> DataFrame:
    null_counts = [f"count(*) - count(`{name}`)" for name in rows.columns]
    non_finite_counts = [
        # NaN sorts above infinity.
        f"count_if(abs(`{name}`) >= double('Infinity'))" if kind == "double" else "0L"
        for name, kind in rows.dtypes
    ]
    totals = rows.agg(
        F.lit(rows.columns).alias("column_name"),
        F.count("*").alias("row_count"),
        F.array(*map(F.expr, null_counts)).alias("null_count"),
        F.array(*map(F.expr, non_finite_counts)).alias("non_finite_count"),
    )
    per_column = totals.select(
        "row_count",
        F.inline(F.arrays_zip("column_name", "null_count", "non_finite_count")),
    )
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "non_finite_count",
    )
