"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from rxledger.operators import claims
from rxledger.operators.divergence import SCENARIOS, estimate_gap_quantiles
from rxledger.queries.deductions import approx_claimed_sales
from rxledger.queries.divergence import approx_divergence_quantiles
from rxledger.queries.sql import load_sql_statements
from tests.comparing import collect_by_key, database


def test_gap_quantiles_are_within_rank_error_bound(spark, source):
    exact = database(source).sql(load_sql_statements()["sorted_scenario_gaps"])
    gaps = {
        (scenario, country): values for scenario, country, values in exact.fetchall()
    }
    estimated = approx_divergence_quantiles(spark, source).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(values)) for key, values in gaps.items()
    )
    for scenario, country, row_count, *quantile_values in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_values):
            min_rank = math.floor((quantile - 0.001) * row_count)
            max_rank = math.ceil((quantile + 0.001) * row_count)
            assert estimate in gaps[scenario, country][max(min_rank - 1, 0) : max_rank]


def test_gap_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    row_count = 200_003
    gap_exprs = [
        f"double(id * 7919 % {row_count}) AS {scenario.gap}"
        for scenario in SCENARIOS.values()
    ]
    for row in estimate_gap_quantiles(
        spark.range(0, row_count, 1, 40).selectExpr("'XA' AS country_id", *gap_exprs)
    ).collect():
        assert [estimate / row_count for estimate in row[3:]] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.00101
        )


def test_claimed_sales_estimate_is_close_to_exact_distinct_count(spark, source):
    exact = database(source).sql(load_sql_statements()["exact_claimed_sales"])
    estimated = {
        row[:4]: row[4] for row in approx_claimed_sales(spark, source).collect()
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact.fetchall()}, rel=0.03
    )


def test_yearly_rollup_deduplicates_sales_across_monthly_sketches(spark):
    receipts_df = spark.range(600_000).selectExpr(
        "string(id div 12) AS sale_id",
        "'XA' AS country_id",
        "make_date(2024, id % 12 + 1, 1) AS receipt_month",
    )
    sketches_df = claims.build_monthly_claim_sketches(receipts_df)
    assert sketches_df.selectExpr("max(length(sales_sketch))").first()[0] < 17_000
    (yearly_row,) = claims.claimed_sales(sketches_df, ["year"]).collect()
    assert (yearly_row.receipts, yearly_row.claimed_sales) == (
        600_000,
        pytest.approx(50_000, rel=0.03),
    )


@pytest.mark.parametrize("place", ["id", "99999 - id", "id * 7919 % 100000"])
def test_finds_heavy_hitters_in_high_cardinality_data_regardless_of_row_order(
    spark, place
):
    brand_expr = f"CASE WHEN {place} < 500 THEN 'at the limit' WHEN {place} < 999 THEN 'just under' ELSE string(id) END"
    receipts_df = spark.range(0, 100_000, 1, 7).selectExpr(
        f"{brand_expr} AS brand_id", "'XA' AS country_id"
    )
    heavy_hitters_df = claims.find_heavy_hitter_markets(receipts_df)
    assert collect_by_key(
        heavy_hitters_df, "brand_id", "estimated_receipts", "total_receipts"
    ) == {"at the limit": (500, 100_000)}
