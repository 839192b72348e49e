"""Tests that declared data quality checks share model scans and find the same failures as when run individually."""

from __future__ import annotations

from collections import Counter

import pytest

from rxledger import Ledgers, Warehouse
from rxledger.operators.checks import (
    VALUE_CHECK_KINDS,
    Check,
    find_check_failures,
    count_string_values,
)
from rxledger.operators.staging import STAGING_VIEWS
from rxledger.plans.build import FACT_TABLE, GL_SEED, build, load_source_ledgers
from rxledger.plans.catalog import published
from rxledger.plans.quality import WAREHOUSE_CHECKS, run_checks
from tests.comparing import assert_same_rows
from tests.scanning import scans_of_writes


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build(Ledgers.in_folder(spark, awkward), warehouse)
    return warehouse


def test_model_is_scanned_once_for_nulls_and_once_for_values(built):
    with scans_of_writes() as scans:
        run_checks(
            built,
            [check for check in WAREHOUSE_CHECKS if check.kind != "gl_reconciliation"],
        )
    expected = dict.fromkeys([FACT_TABLE, *STAGING_VIEWS.values()], 2) | {
        GL_SEED: 1,
        "brand_lookup": 1,
        "country_lookup": 1,
    }
    assert {table: scans.count(table) for table in expected} == expected


def test_shared_scans_find_same_failures_as_individual_checks(built):
    checks = [
        *(
            check
            for check in WAREHOUSE_CHECKS
            if check.model in (FACT_TABLE, GL_SEED, "stg_sales")
        ),
        Check("stg_sales", "unique", "brand_id"),
        Check("stg_sales", "unique", "sale_month"),
        Check("stg_sales", "accepted_values", "paid_units_shipped", [0, 1, None]),
        Check("stg_returns", "accepted_values", "country_id", ["XA", "", None]),
        Check("stg_rebates_govt", "accepted_values", "country_id", []),
    ]
    reference_ledgers, expected = (
        load_source_ledgers(built).replacing(finance_gl=published(built, GL_SEED)),
        [],
    )
    for check in checks:
        failures_df = find_check_failures(
            check, published(built, check.model), reference_ledgers
        ).selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))",
            "n_records" if check.kind in VALUE_CHECK_KINDS else "1",
        )
        expected += [(*check[:3], *row) for row in failures_df.collect()]
    failure_counts = {
        tuple(row[:3]): row.failures for row in run_checks(built, checks).collect()
    }
    assert failure_counts == Counter(row[:3] for row in expected)
    assert_same_rows(built.table("audit", "check_failures").read().collect(), expected)


def test_string_value_counts_do_not_collide_across_columns(spark):
    columns = [f"c{i}" for i in range(12)]
    values = ["", ":", "1:", "0:1", "é\n"]
    df = spark.createDataFrame(
        [(value,) * 12 for value in [*values, *values, None, None, "once"]], columns
    )
    checks = [
        *(Check("any", "unique", column) for column in columns),
        Check("any", "accepted_values", "c1", []),
    ]
    expected = [
        ("c1", "once", 1),
        *((column, value, 2) for column in columns for value in values),
    ]
    assert_same_rows(count_string_values(df, checks).collect(), expected)
    assert count_string_values(df.filter("c0 IS NULL"), checks).isEmpty()
