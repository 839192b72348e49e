"""Tests that dashboard panels share report scans and match the same views computed independently."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxledger import Ledgers, Warehouse
from rxledger.operators import reports
from rxledger.operators.divergence import SCENARIOS
from rxledger.plans.build import build, get_model_table
from rxledger.plans.dashboard import DETAIL_PANELS, write_panels
from tests.comparing import assert_same_rows, get_physical_plan
from tests.scanning import scans_of_writes

REPORTS = ("rpt_metric_divergence", "rpt_governed_revenue")


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    """Return a built warehouse with AQE partition coalescing disabled, so that a panel spans several files."""
    session = spark.newSession()
    root = str(tmp_path_factory.mktemp("warehouse"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    build(Ledgers.in_folder(spark, awkward), Warehouse(spark, root))
    return Warehouse(session, root)


def read_rows_in_file_order(folder: Path):
    return [
        tuple(row.values())
        for file in sorted(folder.glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]


@pytest.mark.parametrize(
    ("scenarios", "brands", "expected_scans"),
    [
        (list(SCENARIOS), None, [1, 3]),
        (
            list(SCENARIOS)[2:] * 2,
            ["Vorquelix", "D'Ulvaxen", "zéphrunol", None],
            [1, 1],
        ),
        (list(SCENARIOS), ["Unknown"], [1, 1]),
        (list(SCENARIOS), [], [0, 0]),
    ],
)
def test_panels_share_scans_and_preserve_rows_and_order(
    built, tmp_path, scenarios, brands, expected_scans
):
    with scans_of_writes() as scans:
        panels = write_panels(built, str(tmp_path), scenarios, brands)
    assert [scans.count(report) for report in REPORTS] == expected_scans

    divergence_df, governed_df = (
        get_model_table(built, report).read() for report in REPORTS
    )
    expected_dfs = {
        "divergence_kpis": reports.compute_scenario_kpis(
            divergence_df, scenarios, brands
        ),
        "governed_share_detail": reports.share_detail(governed_df, brands),
        "governed_revenue_detail": reports.revenue_detail(governed_df, brands),
        "brand_summary": reports.brand_summary(governed_df, brands),
    }
    for scenario, panel in DETAIL_PANELS.items():
        expected_dfs[panel] = reports.build_scenario_detail(
            divergence_df, scenario, brands if scenario in scenarios else []
        )
    for panel, expected_df in expected_dfs.items():
        actual_rows, expected_rows = (
            read_rows_in_file_order(tmp_path / panel),
            expected_df.collect(),
        )
        assert panels[panel].dtypes == expected_df.dtypes
        assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
        assert_same_rows(actual_rows, expected_rows)


def test_range_partitioning_splits_skewed_key_without_extra_shuffle(built):
    sale_df = (
        get_model_table(built, "rpt_metric_divergence")
        .read()
        .filter("brand_name IS NOT NULL")
        .limit(1)
    )
    partitioned_df = reports.range_partition_scenarios(
        built.spark.range(0, 8_000, 1, 16).crossJoin(sale_df), list(SCENARIOS)
    )
    detail_df = reports.build_scenario_detail(
        partitioned_df, "rebate_netting", in_ranges=True
    )
    assert "Exchange" not in get_physical_plan(detail_df)
    partition_sizes = [
        size
        for _, size in detail_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) <= 2_000
