"""Build dashboard panels from the stored reports, without reading the source ledgers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.scratch import materialise
from rxledger.operators import reports
from rxledger.operators.divergence import SCENARIOS
from rxledger.operators.reports import BrandSelection
from rxledger.plans.build import FACT_TABLE, get_model_table
from rxledger.sources.tables import Table, Warehouse

DETAIL_PANELS = {
    "rebate_netting": "detail_rebate_netting",
    "chargeback_timing": "detail_chargeback_timing",
    "sellthrough_vs_shipin": "detail_sellthrough",
    "returns_allocation": "detail_returns_allocation",
    "market_share_denominator": "detail_market_denominator",
}
# Columns that the panels need from each report.
_DIVERGENCE_COLUMNS = ("brand_id", *reports.get_scenario_columns(tuple(SCENARIOS)))
_GOVERNED_COLUMNS = tuple(
    dict.fromkeys([*reports.SUMMARY_COLUMNS, *reports.SHARE_DETAIL_COLUMNS])
)


class ScenarioPage(NamedTuple):
    """The four dashboard panels for one scenario. Each is lazy, so only those displayed are computed."""

    headline: DataFrame
    competing_figures: DataFrame
    governed_figures: DataFrame
    brand_summary: DataFrame


def build_scenario_page(
    warehouse: Warehouse, scenario: str, brands: BrandSelection = None
) -> ScenarioPage:
    """Build the page for one scenario, filtered to the selected brand names."""
    divergence_df = get_model_table(warehouse, "rpt_metric_divergence").read()
    governed_df = get_model_table(warehouse, "rpt_governed_revenue").read()
    build_governed_detail = (
        reports.share_detail
        if scenario == "market_share_denominator"
        else reports.revenue_detail
    )
    return ScenarioPage(
        reports.compute_scenario_kpis(divergence_df, [scenario], brands),
        reports.build_scenario_detail(divergence_df, scenario, brands),
        build_governed_detail(governed_df, brands),
        reports.brand_summary(governed_df, brands),
    )


def write_panels(
    warehouse: Warehouse,
    output_dir: str,
    scenarios: Sequence[str] = tuple(SCENARIOS),
    brands: BrandSelection = None,
) -> dict[str, DataFrame]:
    """Write all ten panels in full to ``<output_dir>/<panel>`` and return the stored results.

    A rerun overwrites every panel, so detail panels for unselected scenarios are written empty.
    The brand list ignores the brand filter. The warehouse is not modified.
    """
    divergence_df, governed_df = run_concurrently(
        warehouse.spark,
        partial(
            _load_filtered_report,
            warehouse,
            "rpt_metric_divergence",
            _DIVERGENCE_COLUMNS,
            brands,
        ),
        partial(
            _load_filtered_report,
            warehouse,
            "rpt_governed_revenue",
            _GOVERNED_COLUMNS,
            brands,
        ),
    )
    panels = {
        "brand_list": reports.list_brand_names(
            get_model_table(warehouse, FACT_TABLE).read()
        ),
        "divergence_kpis": reports.compute_scenario_kpis(
            divergence_df, scenarios, brands
        ),
        **_build_detail_panels(divergence_df, scenarios, brands),
        "governed_share_detail": reports.share_detail(governed_df, brands),
        "governed_revenue_detail": reports.revenue_detail(governed_df, brands),
        "brand_summary": reports.brand_summary(governed_df, brands),
    }
    write_tasks = [
        partial(Table(warehouse.spark, f"{output_dir}/{panel}").replace, df)
        for panel, df in panels.items()
    ]
    return dict(zip(panels, run_concurrently(warehouse.spark, *write_tasks)))


def _load_filtered_report(
    warehouse: Warehouse, model: str, columns: Sequence[str], brands: BrandSelection
) -> DataFrame:
    """Load a report shared by several panels. Brand-filtered rows are materialised so it is scanned only once."""
    report_df = get_model_table(warehouse, model).read()
    return (
        report_df
        if brands is None
        else materialise(reports.filter_by_brands(report_df, brands).select(*columns))
    )


def _build_detail_panels(
    divergence_df: DataFrame, scenarios: Sequence[str], brands: BrandSelection
) -> dict[str, DataFrame]:
    """Build the detail panels, sharing one range partitioning when three or more scenarios are selected.

    Sorting separately takes two passes per panel. Shared range partitioning takes two passes plus one per panel.
    """
    partitioned_df = (
        reports.range_partition_scenarios(divergence_df, scenarios, brands)
        if len(set(scenarios)) >= 3
        else None
    )

    def build_panel(scenario: str) -> DataFrame:
        if partitioned_df is not None and scenario in scenarios:
            return reports.build_scenario_detail(
                partitioned_df, scenario, brands, in_ranges=True
            )
        return reports.build_scenario_detail(
            divergence_df, scenario, brands if scenario in scenarios else []
        )

    return {panel: build_panel(scenario) for scenario, panel in DETAIL_PANELS.items()}
