"""Test that each named query matches its DuckDB reference SQL, where one is defined."""

import sys

import pytest

from tests.support import assert_matches_sql
from tillwash.plans import collect_queries

QUERIES = collect_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_retail_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), STATEMENTS[name], small_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_adverse_session_config(
    spark, unfriendly, odd_dir, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), STATEMENTS[name], empty_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_estimates_and_models_on_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"approx_summary": 3, "approx_distinct_counts": 16}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
