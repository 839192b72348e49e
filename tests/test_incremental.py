"""Tests that late, duplicate and out-of-order incremental loads produce the same tables as a full load."""

from __future__ import annotations

import pytest

from rxledger import Ledgers
from rxledger.operators.revenue import FACT_COLUMNS, build_revenue_fact
from rxledger.plans import general_ledger, rebate_types
from rxledger.plans.build import (
    FACT_TABLE,
    build,
    build_warehouse_fact,
    get_model_table,
    publish_model,
    refresh_fact_months,
)
from rxledger.plans.late_deductions import merge_load
from rxledger.plans.migration import migrate
from rxledger.queries import metrics
from rxledger.queries.general_ledger import gl_extract, parse_gl_feed
from rxledger.queries.sql import load_sql_statements
from rxledger.queries.warehouse import REBATE_TYPES, take_in_typed_rebates
from tests.comparing import assert_matches_sql, assert_same_rows, collect_by_key
from tests.samples import (
    generate_edge_case_tables,
    make_change_record,
    month,
    write_tables,
)
from tests.stopping import Stop, fail_before_publish

REFERENCE_SQL = load_sql_statements()


@pytest.fixture
def loads(ledgers_of):
    """Split the rows of the ``awkward`` edge-case dataset round-robin into three loads."""
    tables = generate_edge_case_tables(seed=1)
    return [
        ledgers_of(**{name: rows[start::3] for name, rows in tables.items()})
        for start in range(3)
    ]


def test_feed_is_deduplicated_by_change_id(spark, warehouse, awkward):
    parse_gl_feed(spark, awkward, warehouse.root)
    stored_df = parse_gl_feed(spark, awkward, warehouse.root)
    valid_df = stored_df.filter("is_valid AND reason IS NULL").drop(
        "is_valid", "reason"
    )
    assert_matches_sql(
        valid_df,
        f"SELECT * EXCLUDE changed_at FROM ({REFERENCE_SQL['valid_gl_changes']})",
        awkward,
    )
    expected_ops = {
        record["change_id"]: record["op"]
        for record in generate_edge_case_tables(seed=1)["finance_gl_feed"]
    }
    assert collect_by_key(stored_df, "change_id", "op") == expected_ops


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 2)])
def test_feed_merge_is_independent_of_load_order(
    spark, loads, warehouse, awkward, order
):
    for load_id in order:
        general_ledger.set_opening_state(
            warehouse, Ledgers.in_folder(spark, awkward).gl
        )
        merged_df = general_ledger.merge_feed(warehouse, loads[load_id].gl_feed)
    assert_matches_sql(merged_df, REFERENCE_SQL["current_general_ledger"], awkward)


def test_stale_upsert_does_not_restore_deleted_key(ledgers_of, warehouse):
    def merge_changes(*changes):
        return general_ledger.merge_feed(
            warehouse, ledgers_of(finance_gl_feed=changes).gl_feed
        ).collect()

    duplicate_rows = [{"brand_id": "A", "country_id": "XA", "gl_month": month(1)}] * 2
    general_ledger.set_opening_state(
        warehouse, ledgers_of(finance_gl=duplicate_rows).gl
    )
    assert merge_changes(make_change_record(5, "A,XA,2024-01-01,,", "delete")) == []
    assert merge_changes(make_change_record(4, "A,XA,2024-01-01,1,1")) == []
    assert merge_changes(make_change_record(6, "A,XA,2024-01-01,2,")) == [
        ("A", "XA", month(1), 2, None, 6)
    ]


def test_version_history_handles_late_and_duplicate_loads(loads, warehouse, awkward):
    for load_id in (1, 2, 1, 0):
        history_df = general_ledger.update_version_history(
            warehouse, loads[load_id].gl_feed
        )
    assert_matches_sql(history_df, REFERENCE_SQL["gl_version_history"], awkward)


def test_merged_loads_match_full_build_after_failure(spark, loads, warehouse, awkward):
    initial_rows = merge_load(warehouse, 0, loads[0]).collect()
    with fail_before_publish("fct_net_revenue"), pytest.raises(Stop):
        merge_load(warehouse, 1, loads[1])
    assert_same_rows(
        warehouse.table("facts", "fct_net_revenue").read().collect(), initial_rows
    )

    for load_id in (2, 1, 1, 0):
        merged_df = merge_load(warehouse, load_id, loads[load_id]).drop("last_load")
    assert_same_rows(
        merged_df.collect(),
        build_revenue_fact(
            Ledgers.in_folder(spark, awkward), merged_df.columns
        ).collect(),
    )


def test_load_rewrites_only_affected_months(ledgers_of, warehouse):
    def make_sale(sale_id, month_number):
        return {
            "sale_id": sale_id,
            "sale_month": month(month_number),
            "gross_revenue": 100,
        }

    def make_return(sale_id, value):
        return {"return_id": "r", "sale_id": sale_id, "return_value": value}

    initial_load = ledgers_of(
        raw_sales=[make_sale("quiet", 1), make_sale("reopened", 2)],
        raw_returns=[make_return("awaited", 7)],
    )
    initial_files = merge_load(warehouse, 0, initial_load).inputFiles()
    merged_df = merge_load(
        warehouse,
        1,
        ledgers_of(
            raw_sales=[make_sale("awaited", 3)],
            raw_returns=[make_return("reopened", 30)],
        ),
    )
    expected = {"quiet": (100, 0), "reopened": (70, 1), "awaited": (93, 1)}
    assert collect_by_key(merged_df, "sale_id", "net_revenue", "last_load") == expected
    rewritten_df = warehouse.spark.read.parquet(
        *set(merged_df.inputFiles()) - set(initial_files)
    )
    assert {row.sale_id for row in rewritten_df.collect()} == {"reopened", "awaited"}


def make_rebates_df(spark, *rows, columns="rebate_type"):
    values = ", ".join(
        f"('r', 's', CAST({row[0]} AS decimal(18,2)), {row[1]})" for row in rows
    )
    return spark.sql(
        f"VALUES {values} AS t (rebate_id, sale_id, rebate_amount, {columns})"
    )


def test_new_rebate_types_and_payers_extend_fact_schema(spark, ledgers_of, warehouse):
    ledgers = ledgers_of(
        raw_sales=[
            {"sale_id": "s", "gross_revenue": 200},
            {"sale_id": "other", "gross_revenue": 50},
        ],
        raw_rebates_govt=[{"rebate_id": "g", "sale_id": "s", "govt_rebate_amount": 20}],
    )
    original_df = publish_model(warehouse, FACT_TABLE, build_revenue_fact(ledgers))
    assert collect_by_key(original_df, "sale_id", "net_revenue") == {
        "s": 180,
        "other": 50,
    }
    rebate_types.record_rebates(
        warehouse, "first", make_rebates_df(spark, (10, "'copay'")), new_types=["copay"]
    )
    migrate(ledgers, warehouse)
    second_batch_df = make_rebates_df(
        spark,
        (4, "'copay', 'hospitals'"),
        (6, "'outcome', NULL"),
        columns="rebate_type, payer_category",
    )
    for _ in range(2):
        rebate_types.record_rebates(
            warehouse, "second", second_batch_df, ["outcome"], ["hospitals"]
        )
        migrated_df = migrate(ledgers, warehouse)

    added_columns = [
        "copay_rebate_amount",
        "outcome_rebate_amount",
        "rebates_to_hospitals",
    ]
    assert migrated_df.dtypes[: len(FACT_COLUMNS)] == original_df.dtypes
    assert migrated_df.columns[len(FACT_COLUMNS) :] == added_columns
    assert collect_by_key(
        migrated_df,
        "sale_id",
        *added_columns,
        "total_deductions",
        "net_revenue",
        "net_revenue_margin_pct",
    ) == {
        "s": (14, 6, 4, 40, 160, 80),
        "other": (0, 0, 0, 0, 50, 100),
    }
    assert_same_rows(
        migrated_df.collect(),
        publish_model(
            warehouse, FACT_TABLE, build_warehouse_fact(ledgers, warehouse)
        ).collect(),
    )


def test_net_revenue_is_consistent_across_consumers_after_migration(
    spark, warehouse, tmp_path
):
    dimension_keys = {"brand_id": "A", "country_id": "XA", "sale_month": month(1)}
    source = write_tables(
        tmp_path / "source",
        raw_sales=[
            {"sale_id": "s", "gross_revenue": 200, **dimension_keys},
            {"sale_id": "other", "gross_revenue": 50, **dimension_keys},
        ],
        raw_rebates_govt=[
            {"rebate_id": "g", "sale_id": sale_id, "govt_rebate_amount": 20}
            for sale_id in ("s", "other")
        ],
    )
    ledgers = Ledgers.in_folder(spark, source)
    target = warehouse.root
    build(ledgers, warehouse)
    rebates_df = make_rebates_df(
        spark,
        (10, "'govt', 'public plan'"),
        (7, "'copay', 'other'"),
        columns="rebate_type, payer_category",
    )
    rebate_types.record_rebates(
        warehouse, "first", rebates_df, ["govt", "copay"], ["public plan"]
    )

    columns = ["govt_rebate_amount", "rebates_to_public_plan", "net_revenue"]
    expected = {"s": (30, 10, 163), "other": (20, 0, 30)}
    assert collect_by_key(migrate(ledgers, warehouse), "sale_id", *columns) == expected
    governed_df = get_model_table(warehouse, "rpt_governed_revenue").read()
    divergence_df = get_model_table(warehouse, "rpt_metric_divergence").read()
    assert collect_by_key(
        governed_df, "sale_id", "copay_rebate_deduction", "net_revenue"
    ) == {"s": (7, 163), "other": (0, 30)}
    assert collect_by_key(
        divergence_df, "sale_id", "s1_team_d_all_deductions", "governed_net_revenue"
    )["s"] == (163, 163)
    assert (
        metrics.metric_net_revenue(spark, source, target=target).first().net_revenue
        == 193
    )
    assert (
        collect_by_key(
            metrics.gross_to_net_waterfall(spark, source, target), "step", "remaining"
        )["copay_rebate"]
        == 193
    )
    assert gl_extract(spark, source, target).first().gl_net_revenue == 193
    assert (
        collect_by_key(
            refresh_fact_months(ledgers, warehouse, [month(1)]), "sale_id", *columns
        )
        == expected
    )
    assert collect_by_key(migrate(ledgers, warehouse), "sale_id", *columns) == expected


def test_typed_rebate_ingestion_is_idempotent_and_quarantines_unknown_types(
    spark, warehouse, awkward
):
    take_in_typed_rebates(spark, awkward, warehouse.root, REBATE_TYPES[:2], [])
    take_in_typed_rebates(spark, awkward, warehouse.root)
    assert_matches_sql(
        take_in_typed_rebates(spark, awkward, warehouse.root),
        REFERENCE_SQL["take_in_typed_rebates"],
        awkward,
    )
    unknown_type_rows = [
        row
        for row in generate_edge_case_tables(seed=1)["raw_rebates_typed"]
        if row["rebate_type"] not in REBATE_TYPES
    ]
    assert (
        warehouse.table("quarantine", "rebates").read().count()
        == len(unknown_type_rows)
        > 0
    )


def test_rejects_undeclared_or_invalid_rebate_type(spark, warehouse):
    with pytest.raises(Exception, match="Undeclared rebate_type: copya"):
        rebate_types.record_rebates(
            warehouse,
            "first",
            make_rebates_df(spark, (1, "'copya'")),
            new_types=["copay"],
        )
    with pytest.raises(ValueError, match="column name"):
        rebate_types.record_rebates(
            warehouse,
            "first",
            make_rebates_df(spark, (1, "'co pay'")),
            new_types=["co pay"],
        )
    assert not warehouse.table("intake", "rebates").exists()
