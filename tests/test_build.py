"""Tests for building, resuming and refreshing the warehouse."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxledger import Ledgers
from rxledger.plans import daily, general_ledger
from rxledger.plans.build import (
    FACT_TABLE,
    MODEL_LAYERS,
    build,
    get_model_table,
    refresh_fact_months,
)
from rxledger.plans.catalog import summarize_warehouse
from rxledger.plans.sales_intake import load_sales
from rxledger.queries.sql import load_sql_statements
from rxledger.queries.warehouse import (
    fct_brand_revenue,
    rpt_governed_revenue,
    rpt_metric_divergence,
)
from rxledger.sources.schemas import SchemaError
from tests.comparing import assert_matches_sql
from tests.samples import (
    make_arrow_table,
    make_change_record,
    month,
    write_files,
    write_tables,
)
from tests.stopping import Stop, fail_before_publish

REFERENCE_SQL = load_sql_statements()
REPORTS = {"rpt_governed_revenue", "rpt_metric_divergence"}


@pytest.fixture
def ledgers(spark, awkward):
    return Ledgers.in_folder(spark, awkward)


def get_file_mtimes(warehouse, folder=""):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.root, folder).rglob("*")
        if file.is_file()
    }


def test_resume_builds_only_missing_models(ledgers, warehouse, awkward):
    with fail_before_publish("dim_brands"), pytest.raises(Stop):
        build(ledgers, warehouse, resume=True)
    with fail_before_publish("rpt_governed_revenue"), pytest.raises(Stop):
        build(ledgers, warehouse, resume=True)
    assert not get_model_table(warehouse, "rpt_governed_revenue").exists()

    assert build(ledgers, warehouse, resume=True) == ["rpt_governed_revenue"]
    call_by_model = {
        model: get_model_table(warehouse, model).state().notes["call"]
        for model in MODEL_LAYERS
    }
    assert call_by_model == dict.fromkeys(MODEL_LAYERS, 1) | {
        "dim_brands": 2,
        "rpt_metric_divergence": 2,
        "rpt_governed_revenue": 3,
    }
    for model in (FACT_TABLE, *REPORTS, "dim_brands"):
        assert_matches_sql(
            get_model_table(warehouse, model).read(), REFERENCE_SQL[model], awkward
        )

    mtimes_before = get_file_mtimes(warehouse)
    assert build(ledgers, warehouse, resume=True) == []
    assert get_file_mtimes(warehouse) == mtimes_before


def test_resume_rebuilds_stale_tables_from_previous_build(
    spark, small, ledgers, warehouse, awkward
):
    build(Ledgers.in_folder(spark, small), warehouse, calendar=(month(2), month(3)))
    assert get_model_table(warehouse, "time_spine").read().count() == 30
    with fail_before_publish(FACT_TABLE), pytest.raises(Stop):
        build(ledgers, warehouse)
    assert_matches_sql(
        get_model_table(warehouse, FACT_TABLE).read(), REFERENCE_SQL[FACT_TABLE], small
    )

    assert set(build(ledgers, warehouse, resume=True)) == {FACT_TABLE, *REPORTS}
    assert_matches_sql(
        summarize_warehouse(warehouse), REFERENCE_SQL["build_warehouse"], awkward
    )


@pytest.mark.parametrize(
    "name", ["raw_chargebacks_actual", "country_lookup", "finance_gl"]
)
def test_invalid_schema_fails_build_before_writing(spark, warehouse, tmp_path, name):
    source = write_tables(tmp_path / "source")
    pq.write_table(
        make_arrow_table(name, []).drop_columns("country_id"),
        f"{source}/{name}.parquet",
    )
    with pytest.raises(SchemaError, match=name):
        build(Ledgers.in_folder(spark, source), warehouse)
    assert not get_file_mtimes(warehouse)


def test_invalid_schema_in_one_part_file_fails_build_before_writing(
    spark, warehouse, tmp_path
):
    rebate_table = make_arrow_table(
        "raw_rebates_govt",
        [{"rebate_id": "g", "sale_id": "s", "govt_rebate_amount": 20}],
    )
    source = write_tables(tmp_path / "source", raw_rebates_govt=None)
    write_files(
        tmp_path / "source" / "raw_rebates_govt.parquet",
        rebate_table,
        rebate_table.drop_columns("govt_rebate_amount"),
    )
    with pytest.raises(SchemaError, match="govt_rebate_amount is missing"):
        build(Ledgers.in_folder(spark, source), warehouse)
    assert not get_file_mtimes(warehouse)


def test_late_market_data_rebuilds_only_affected_partitions(
    ledgers, warehouse, awkward
):
    late_months = [month(13), month(14)]
    on_time_df = ledgers.market.filter(~ledgers.market.month.isin(late_months))
    build(ledgers.replacing(raw_market_units=on_time_df), warehouse)
    stale_df = get_model_table(warehouse, FACT_TABLE).read()
    assert (
        stale_df.filter(stale_df.sale_month.isin(late_months))
        .filter("sub_class_total_units != 0")
        .isEmpty()
    )

    mtimes_before = get_file_mtimes(warehouse, f"facts/{FACT_TABLE}")
    for _ in range(2):
        assert_matches_sql(
            refresh_fact_months(ledgers, warehouse, late_months),
            REFERENCE_SQL[FACT_TABLE],
            awkward,
        )
    mtimes_after = get_file_mtimes(warehouse, f"facts/{FACT_TABLE}")
    changed_partitions = {
        file.parent.name
        for file, _ in mtimes_after.items() ^ mtimes_before.items()
        if file.suffix == ".parquet"
    }
    assert changed_partitions == {
        f"sale_month={month_start}" for month_start in late_months
    }

    assert set(build(ledgers, warehouse, resume=True)) == {
        *REPORTS,
        "dim_brands",
        "dim_countries",
        "dim_market_class",
    }
    for model in ("rpt_governed_revenue", "dim_market_class"):
        assert_matches_sql(
            get_model_table(warehouse, model).read(), REFERENCE_SQL[model], awkward
        )
    assert build(ledgers, warehouse, resume=True) == []


def test_standalone_report_reads_stored_fact_table(spark, warehouse, awkward, empty):
    fact_df = fct_brand_revenue(spark, awkward, warehouse.root)
    for report in (rpt_governed_revenue, rpt_metric_divergence):
        assert report(spark, empty, warehouse.root).count() == fact_df.count() > 0


def test_daily_refresh_is_idempotent(ledgers, warehouse, awkward):
    daily.run_daily_refresh(ledgers, warehouse)
    quarantined_count = warehouse.table("quarantine", "gl_changes").read().count()
    assert_matches_sql(
        daily.run_daily_refresh(ledgers, warehouse),
        REFERENCE_SQL["daily_refresh"],
        awkward,
    )
    assert (
        warehouse.table("quarantine", "gl_changes").read().count()
        == quarantined_count
        > 0
    )


def test_refresh_uses_most_recently_delivered_ledger(ledgers_of, warehouse):
    def make_ledgers(net_revenue):
        rows = [
            {
                "brand_id": brand_id,
                "country_id": "XA",
                "gl_month": month(1),
                "gl_net_revenue": net_revenue,
            }
            for brand_id in "AB"
        ]
        return ledgers_of(
            finance_gl=rows,
            finance_gl_feed=(
                [make_change_record(1, "B,XA,2024-01-01,,7")]
                if net_revenue == 100
                else []
            ),
        )

    def collect_net_revenue(gl_df):
        return dict(gl_df.select("brand_id", "gl_net_revenue").collect())

    general_ledger.seed_ledger(warehouse, make_ledgers(50).gl)
    daily.run_daily_refresh(make_ledgers(100), warehouse)
    assert collect_net_revenue(
        get_model_table(warehouse, "seed_finance_gl").read()
    ) == {"A": 50, "B": 7}
    general_ledger.seed_ledger(warehouse, make_ledgers(555).gl)
    for source_revenue, expected in [(100, 555), (555, 555), (900, 900)]:
        general_ledger.sync_from_source(warehouse, make_ledgers(source_revenue).gl)
        assert collect_net_revenue(general_ledger.read_current_ledger(warehouse)) == {
            "A": expected,
            "B": 7,
        }


def test_reloading_sales_overwrites_accepted_and_rejected_tables(
    spark, small, ledgers, warehouse
):
    load_sales(Ledgers.in_folder(spark, small), warehouse)
    accepted_df, rejected_df = load_sales(ledgers, warehouse)
    assert accepted_df.columns == ledgers.sales.columns
    assert 0 < accepted_df.count() == ledgers.sales.count() - rejected_df.count()
