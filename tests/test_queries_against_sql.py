"""Check that every query with a reference SQL statement returns the same result as DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

import tabwright.queries
from tests.support import assert_same_table


def _discover_queries_with_sql():
    module_names = {
        module.name for module in pkgutil.iter_modules(tabwright.queries.__path__)
    }
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        query_module = importlib.import_module(f"tabwright.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"tabwright.queries.{module_name}_sql")
        )
        for query_name, query in inspect.getmembers(query_module, inspect.isfunction):
            if (
                not query_name.startswith("_")
                and query.__module__ == query_module.__name__
                and query_name.upper() in statements
            ):
                yield pytest.param(query, statements[query_name.upper()], id=query_name)


@pytest.mark.parametrize(("query", "statement"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(
    spark, harsh_dir, harsh_duck, side_by_side, query, statement
):
    actual = side_by_side(lambda query, **_: query(spark, harsh_dir).toArrow())
    assert_same_table(actual, harsh_duck.sql(statement).to_arrow_table())
