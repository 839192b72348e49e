"""Tests for consumers that have only the warehouse path: SQL, the data dictionary, quality checks and the dashboard."""

from __future__ import annotations

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest

from rxledger import Ledgers, Warehouse
from rxledger.operators.checks import Check
from rxledger.plans import catalog
from rxledger.plans.build import FACT_TABLE, build, refresh_fact_months
from rxledger.plans.dashboard import write_panels
from rxledger.plans.quality import run_checks
from rxledger.queries import dashboard, general_ledger, metrics, quality
from rxledger.queries.catalogue import build_query_registry
from rxledger.queries.sql import load_sql_statements
from rxledger.queries.warehouse import describe_warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_column_types,
    database,
)
from tests.samples import generate_edge_case_tables, month, write_tables

EXPECTED_STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build(Ledgers.in_folder(spark, awkward), warehouse)
    return warehouse


def collect_result_columns(source, statement_name):
    """Run a reference SQL statement and return (name, type, values) for each result column."""
    result = database(source).sql(EXPECTED_STATEMENTS[statement_name])
    rows = result.fetchall()
    return [
        (column, dtype, [row[i] for row in rows])
        for i, (column, dtype) in enumerate(get_column_types(result))
    ]


def test_sql_and_parquet_readers_see_rebuilds_and_refreshes(
    spark, warehouse, small, awkward
):
    ledgers = Ledgers.in_folder(spark, awkward)
    reader_session = spark.newSession()
    build(Ledgers.in_folder(spark, small), warehouse)
    catalog.register_views(Warehouse(reader_session, warehouse.root))
    assert_matches_sql(
        reader_session.table("staging.stg_sales"),
        EXPECTED_STATEMENTS["stg_sales"],
        small,
    )
    assert_matches_sql(
        reader_session.table(f"facts.{FACT_TABLE}"),
        EXPECTED_STATEMENTS[FACT_TABLE],
        small,
    )

    build(
        ledgers.replacing(
            raw_sales=ledgers.sales.filter("NOT sale_month <=> '2024-01-01'")
        ),
        warehouse,
    )
    staged_df = catalog.published(
        Warehouse(reader_session, warehouse.root), "stg_sales"
    )
    assert staged_df.filter("sale_month = '2024-01-01'").isEmpty()
    refresh_fact_months(ledgers, warehouse, [month(1)])
    build(ledgers, warehouse, resume=True)
    assert_matches_sql(
        reader_session.table(f"facts.{FACT_TABLE}"),
        EXPECTED_STATEMENTS[FACT_TABLE],
        awkward,
    )
    report = "rpt_governed_revenue"
    for df in (
        reader_session.table(f"reports.{report}"),
        reader_session.read.parquet(warehouse.path("reports", report)),
    ):
        assert_matches_sql(df, EXPECTED_STATEMENTS[report], awkward)
    staged_df = catalog.run_sql(
        Warehouse(reader_session, warehouse.root), "SELECT * FROM staging.stg_sales"
    )
    assert_matches_sql(staged_df, EXPECTED_STATEMENTS["stg_sales"], awkward)


def test_queries_with_target_do_not_read_source_ledgers(
    spark, built, awkward, tmp_path
):
    lookups_only = write_tables(
        tmp_path,
        **{
            name: generate_edge_case_tables(1)[name]
            for name in ("brand_lookup", "country_lookup")
        },
    )
    queries = build_query_registry([dashboard, metrics, general_ledger]) | {
        "check_summary": quality.check_summary
    }
    del queries["gl_version_history"]

    def assert_query_matches(name):
        assert "target" in inspect.signature(queries[name]).parameters
        assert_matches_sql(
            queries[name](spark, lookups_only, target=built.root),
            EXPECTED_STATEMENTS[name],
            awkward,
        )

    with ThreadPoolExecutor(4) as pool:
        assert (
            len(
                list(
                    pool.map(assert_query_matches, queries.keys() & EXPECTED_STATEMENTS)
                )
            )
            > 30
        )


def test_data_dictionary_describes_every_column(spark, built, awkward):
    describe_warehouse(spark, awkward, built.root)
    dictionary_df = describe_warehouse(spark, awkward, built.root)
    expected = [("metrics", "time_spine", "date_day", "date", 731, 0)] + [
        (layer, model, column, dtype, len(values), values.count(None))
        for model, layer in catalog.OBJECT_LAYERS.items()
        if model != "time_spine"
        for column, dtype, values in collect_result_columns(awkward, model)
    ]
    assert_same_rows(
        dictionary_df.select(dictionary_df.columns[:6]).collect(), expected
    )
    assert (
        len(
            collect_by_key(
                dictionary_df.select("description", "model").distinct(),
                "description",
                "model",
            )
        )
        == 15
    )
    metric_columns = collect_by_key(
        dictionary_df.filter("metric_label IS NOT NULL"),
        "metric_name",
        "model",
        "column_name",
        "metric_label",
    )
    assert set(metric_columns) == set(metrics.ADDITIVE_METRICS)
    assert metric_columns["revenue_gross"] == (
        FACT_TABLE,
        "gross_revenue",
        "Gross Revenue",
    )


def test_dashboard_panels_are_written_in_full(spark, built, awkward, tmp_path):
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(built.root).rglob("*")
    }
    panel_stats = dashboard.serve_dashboard(
        spark, awkward, built.root, str(tmp_path)
    ).collect()
    expected = []
    for panel in {row.panel for row in panel_stats}:
        for column, dtype, values in collect_result_columns(awkward, panel):
            non_null = [value for value in values if value is not None]
            total = (
                sum(Decimal(str(value)) for value in non_null)
                if non_null and dtype != "string"
                else None
            )
            expected.append(("all", panel, column, len(values), len(non_null), total))
    assert_same_rows([row for row in panel_stats if row.selection == "all"], expected)
    assert len(panel_stats) == 2 * len(expected)
    assert len({row.panel for row in panel_stats}) == 10

    panels = write_panels(
        built, str(tmp_path / "all"), ["rebate_netting"], ["Zéphrunol"]
    )
    overwritten_df = spark.read.parquet(str(tmp_path / "all" / "detail_rebate_netting"))
    assert {row.brand_name for row in overwritten_df.collect()} == {"Zéphrunol"}
    assert [
        panels[name].count()
        for name in ("brand_list", "divergence_kpis", "detail_sellthrough")
    ] == [4, 1, 0]
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in Path(built.root).rglob("*")
    }


def test_audit_table_stores_only_failures_from_latest_run(built):
    run_checks(built, [Check("stg_returns", "not_null", "return_month")])
    checks = [
        Check("dim_countries", "accepted_values", "region", ["South"]),
        Check("time_spine", "unique", "date_day"),
    ]
    results = collect_by_key(
        run_checks(built, checks), "model", "failures", "failing_rows", "passed"
    )
    assert results == {"dim_countries": (1, 2, False), "time_spine": (0, 0, True)}
    (audit_row,) = built.table("audit", "check_failures").read().collect()
    assert json.loads(audit_row.failure)["value_field"] == "North"


@pytest.mark.parametrize(
    ("check", "complaint"),
    [
        (Check("stg_refunds", "unique", "sale_id"), "Unknown model"),
        (Check("stg_sales", "unique", "order_id"), "Unknown column"),
        (Check("stg_sales", "positive", "sale_id"), "Unknown test kind"),
        (Check("stg_sales", "accepted_values", "sale_id", "brand_lookup"), "as a list"),
        (Check("stg_sales", "gl_reconciliation", "gross_revenue"), "Only net_revenue"),
        (Check(FACT_TABLE, "unique", "sale_id"), "only once"),
    ],
)
def test_rejects_invalid_check_before_running_any_checks(built, check, complaint):
    state_before = built.table("audit", "check_failures").state()
    with pytest.raises(ValueError, match=complaint):
        run_checks(built, [Check(FACT_TABLE, "unique", "sale_id"), check])
    assert built.table("audit", "check_failures").state() == state_before


def test_check_summary_accepts_custom_checks(spark, built, awkward):
    checks = [
        Check(FACT_TABLE, "not_null", "return_units"),
        Check(FACT_TABLE, "accepted_values", "sub_class", ["K1"]),
    ]
    summary_df = quality.check_summary(spark, awkward, built.root, checks)
    assert collect_by_key(summary_df, "check_name", "failures") == {
        "not_null_return_units": 0,
        "accepted_values_sub_class": 1,
    }
