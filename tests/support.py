"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sparkspread.plans.registry import load_sql_definition
from sparkspread.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with null."""
    rows = list(rows)
    assert all(set(row) <= set(INPUT_TABLES[table_name]) for row in rows)
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in INPUT_TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def records(result: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return result.toArrow().to_pylist()


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        _to_tuples((result.select(*columns) if columns else result).toArrow()),
        key=_sort_key,
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            # Materialize a table instead of a view, since Parquet statistics do not account for NaN.
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, query_name: str, folder: str, ordered: bool = False
) -> int:
    """Assert that column names, types and rows match a query's SQL definition, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(folder, load_sql_definition(query_name))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), ordered)
    return actual.num_rows


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing doubles within a floating-point tolerance."""
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _rows_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _rows_match(got: tuple, wanted: tuple) -> bool:
    return got == wanted or (
        len(got) == len(wanted) and all(map(_values_match, got, wanted))
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key with nulls first and NaN last, rounding doubles so float error does not affect order."""

    def value_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        if isinstance(value, list):
            return (1, [value_key(item) for item in value])
        return (0,) if value is None else (1, value)

    return [value_key(value) for value in row]
