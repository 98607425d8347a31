"""Tests that each query with a SQL equivalent returns the same columns and rows as that SQL in DuckDB."""

import importlib

import pytest

from dockcast.plans.catalog import discover_queries
from tests.comparing import assert_matches_sql, physical_plan

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, SQL_STATEMENTS[name])

    plan = physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
