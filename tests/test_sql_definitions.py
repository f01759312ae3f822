"""Tests that compare each query's result with its reference SQL."""

import pytest

from sparkspread.plans.registry import discover_queries, load_sql_definition
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(name for name in QUERIES if load_sql_definition(name))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))
ORDERED_QUERIES = {
    "price_dashboard",
    "supply_demand_fundamentals",
    "infrastructure_disruption",
    "pipe_status_report",
    "refinery_status_report",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert (
        assert_matches_sql(result, name, data_dir, ordered=name in ORDERED_QUERIES) > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        5 if name == "score_weight_fit" else 0
    )
