"""Tests for brand filters, sort order, metric queries and consistency of totals across jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from rxledger import Ledgers, Warehouse
from rxledger.operators import checks, reconciliation, reports, timing, trends
from rxledger.operators.divergence import SCENARIOS
from rxledger.operators.metrics import query_metrics
from rxledger.operators.revenue import FACT_COLUMNS, build_revenue_fact
from rxledger.plans.build import FACT_TABLE, build, get_model_table
from rxledger.plans.dashboard import build_scenario_page
from rxledger.queries import dashboard
from rxledger.queries.sql import load_sql_statements
from rxledger.queries.warehouse import rpt_governed_revenue
from tests.comparing import assert_matches_sql, assert_same_rows, collect_by_key
from tests.samples import month


@pytest.fixture(scope="module")
def ledgers(spark, awkward):
    return Ledgers.in_folder(spark, awkward)


@pytest.fixture(scope="module")
def built(spark, ledgers):
    warehouse = Warehouse(spark)
    build(ledgers, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def fact(built):
    return get_model_table(built, FACT_TABLE).read()


def assert_sorted(df, *columns):
    keys = [
        [(row[column] is None, row[column]) for column in columns]
        for row in df.collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_page_from_stored_reports_matches_reference_sql(built, awkward):
    page = build_scenario_page(built, "chargeback_timing")
    statements = load_sql_statements()
    assert_matches_sql(
        page.competing_figures, statements["detail_chargeback_timing"], awkward
    )
    assert_matches_sql(
        page.governed_figures, statements["governed_revenue_detail"], awkward
    )
    assert_matches_sql(page.brand_summary, statements["brand_summary"], awkward)
    share_page = build_scenario_page(built, "market_share_denominator")
    assert_matches_sql(
        share_page.governed_figures, statements["governed_share_detail"], awkward
    )


def test_results_are_sorted_by_code_point_with_nulls_last(spark, built, awkward):
    page = build_scenario_page(built, "rebate_netting")
    assert_sorted(page.competing_figures, "month", "brand_name", "country_id")
    assert_sorted(page.governed_figures, "month", "brand_name", "country_id")
    assert_sorted(page.brand_summary, "brand_name")
    assert_sorted(dashboard.brand_list(spark, awkward), "brand_name")
    assert_sorted(
        rpt_governed_revenue(spark, awkward), "sale_month", "brand_id", "country_id"
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_kpis_are_filtered_by_scenario_and_brand(spark, built, awkward, scenario):
    kpis = dashboard.divergence_kpis(spark, awkward, scenario, ["Vorquelix"]).collect()
    assert (
        kpis == build_scenario_page(built, scenario, ["Vorquelix"]).headline.collect()
    )
    assert [(row.scenario, row.brand_count) for row in kpis] == [(scenario, 2)]


def test_empty_brand_filter_returns_empty_panels(built):
    kpis_df, *panels = build_scenario_page(built, "rebate_netting", [])
    assert kpis_df.collect() == [("rebate_netting", None, None, 0, 0)]
    assert all(panel.isEmpty() for panel in panels)


def test_brand_filter_treats_names_as_literals(fact):
    filtered_df = reports.filter_by_brands(
        fact, ["D'Ulvaxen", "vorquelix", "' OR '1' = '1"]
    )
    assert filtered_df.select("brand_id").distinct().collect() == [("C",)]
    with pytest.raises(TypeError):
        reports.filter_by_brands(fact, "Vorquelix")


def test_rejects_unknown_scenario(built):
    with pytest.raises(ValueError, match="Unknown scenario"):
        build_scenario_page(built, "currency")


@pytest.mark.parametrize("column", FACT_COLUMNS)
def test_each_fact_column_can_be_selected_alone(ledgers, fact, column):
    assert build_revenue_fact(ledgers, [column]).dtypes == fact.select(column).dtypes


def test_every_grain_sums_to_grand_total(fact):
    metrics = ["net_revenue", "units_sold"]
    grand_total = query_metrics(fact, metrics).first()
    periods_df = query_metrics(
        fact, metrics, ["sale_month", "brand_name"], ["month", "quarter", "year"]
    )
    totals_df = periods_df.groupBy("grain").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )
    assert collect_by_key(totals_df, "grain", *metrics) == dict.fromkeys(
        ["month", "quarter", "year"], grand_total
    )


def test_ratio_metric_can_be_queried_without_its_components(fact):
    ratio_df = query_metrics(
        fact, ["margin_pct"], ["brand_id"], where=F.col("country_id") == "XA"
    )
    combined_df = query_metrics(
        fact, ["revenue_gross", "margin_pct"], ["brand_id"], where="country_id = 'XA'"
    )
    assert ratio_df.columns == ["brand_id", "margin_pct"]
    assert_same_rows(ratio_df.collect(), combined_df.drop("revenue_gross").collect())


@pytest.mark.parametrize(
    ("asked", "complaint"),
    [
        ({"metrics": ["profit"]}, "Unknown metric"),
        ({"metrics": []}, "at least one metric"),
        ({"metrics": ["units_sold"], "by": ["molecule"]}, "Unknown dimension"),
        ({"metrics": ["units_sold"], "by": ["sale_month"], "grain": "week"}, "monthly"),
        (
            {"metrics": ["units_sold"], "by": ["sale_month"], "grain": ["year", "day"]},
            "monthly",
        ),
        (
            {"metrics": ["units_sold"], "by": ["brand_id"], "grain": "year"},
            "needs sale_month",
        ),
    ],
)
def test_rejects_invalid_metric_query(fact, asked, complaint):
    with pytest.raises(ValueError, match=complaint):
        query_metrics(fact, **asked)


def test_time_series_accepts_mid_month_bounds(ledgers_of):
    sales = [
        {
            "brand_id": "A",
            "country_id": "XA",
            "sale_month": month(n),
            "gross_revenue": n,
        }
        for n in (11, 12, 14)
    ]
    series_df = trends.build_revenue_time_series(
        build_revenue_fact(ledgers_of(raw_sales=sales)),
        date(2024, 11, 2),
        date(2025, 3, 15),
    )
    assert collect_by_key(
        series_df, "month", "net_revenue", "year_to_date", "trailing_3_months"
    ) == {
        month(12): (12, 12, 12),
        month(13): (0, 0, 12),
        month(14): (14, 14, 26),
        month(15): (0, 14, 14),
    }


def test_timing_bridge_matches_divergence_report_totals(built, ledgers):
    bridge_df = timing.build_timing_basis_bridge(
        timing.union_late_arrivals(ledgers.receipts, ledgers.returns), ledgers.sales
    )
    report_df = get_model_table(built, "rpt_metric_divergence").read()
    for kind, column in [
        ("chargeback", "chargeback_cash"),
        ("return", "returns_on_return_month"),
    ]:
        expected_df = (
            report_df.groupBy("sale_month")
            .agg(F.sum(column).alias("amount"))
            .filter("amount != 0")
        )
        actual_df = bridge_df.filter(f"kind = '{kind}' AND report_amount != 0").select(
            "arrival_month", "report_amount"
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_fact_reconciles_with_its_own_gl_extract(fact, ledgers):
    assert reconciliation.find_breaks(
        fact, reconciliation.to_gl_schema(fact), tolerance=0
    ).isEmpty()
    assert not reconciliation.find_breaks(fact, ledgers.gl).isEmpty()


def test_every_data_test_can_fail(fact, ledgers):
    results = checks.run_fact_tests(fact, ledgers).collect()
    assert [result.passed for result in results] == [False] * 12


@pytest.mark.parametrize(
    ("accepted", "failing"),
    [
        (["x"], {"X": 2, "": 1}),
        (["x", "X", None], {"": 1}),
        ([], {"x": 1, "X": 2, "": 1}),
    ],
)
def test_accepted_values_can_be_a_list(spark, accepted, failing):
    df = spark.sql("VALUES ('x'), ('X'), ('X'), (''), (NULL) AS t (code)")
    assert (
        collect_by_key(
            checks.find_unaccepted_values(df, "code", accepted),
            "value_field",
            "n_records",
        )
        == failing
    )


def test_data_tests_support_arbitrary_tables_and_column_names(spark):
    column = "payer's code"
    df = spark.sql("VALUES (1, 7), (2, 7), (3, NULL)").toDF("id", column)
    assert checks.find_duplicate_values(df, column).collect() == [(7, 2)]
    assert checks.find_null_values(df, ["id", column], ["id"]).collect() == [
        (column, 3)
    ]
    assert checks.find_unaccepted_values(df, column, [8]).collect() == [
        (column, "7", 2)
    ]
