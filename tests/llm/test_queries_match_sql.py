"""Tests that corpus queries with a SQL equivalent return the same results as DuckDB on full tables."""

from __future__ import annotations

import duckdb
import pytest

from rxledger.llm import queries, statements
from tests.comparing import assert_same_result


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (
            queries.near_duplicate_groups,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            "documents",
        ),
        (
            queries.best_matching_vectors,
            statements.BEST_MATCHING_VECTORS_SQL,
            "embeddings",
        ),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["near duplicates", "best matches", "archived pages"],
)
def test_query_matches_reference_sql(spark, realistic, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{realistic}/{table}.parquet").create_view(table)
        assert_same_result(query(spark, realistic), connection.sql(statement))
