"""Check that every query with a reference SQL statement matches DuckDB on realistic, edge-case and empty tables."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_duckdb


def _discover_sql_queries():
    for module_name in (
        "shoppers",
        "feeds",
        "models",
        "evaluation",
        "returns",
        "rebalancing",
        "quotas",
    ):
        plan_module = import_module(f"tillquant.plans.{module_name}")
        sql_module = import_module(f"tillquant.plans.{module_name}_sql")
        for name, query in vars(plan_module).items():
            if getattr(
                query, "__module__", None
            ) == plan_module.__name__ and not name.startswith("_"):
                if hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query, sql", list(_discover_sql_queries()))
def test_query_matches_sql(spark, request, query, sql, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, input_dir), run_duckdb(input_dir, sql))
