"""Tests that every query with an exact SQL reference matches it, using only built-in Spark functions."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rxledger.queries.catalogue import build_query_registry
from rxledger.queries.sql import load_sql_statements
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = build_query_registry()
STATEMENTS = load_sql_statements()
QUERY_NAMES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


def compare(spark, source, name):
    result_df = QUERIES[name](spark, source)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, STATEMENTS[name], source)


@pytest.fixture(scope="module")
def comparisons(request, spark, source):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, source, name)
            for name in QUERY_NAMES_WITH_SQL
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
