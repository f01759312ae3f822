"""Discovery of named queries and their equivalent SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    modules = [
        import_module(f"{__package__}.{path.parent.name}.queries")
        for path in sorted(_ROOT.glob("*/queries.py"))
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Load the DuckDB SQL in <name>.sql, inlining each {{other}} file as a subquery. Return None if not found."""
    path = next(_ROOT.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
