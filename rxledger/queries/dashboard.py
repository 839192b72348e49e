"""Dashboard panel queries. ``brands`` filters by brand name; ``None`` selects all named brands.

Panels read the published reports in ``target`` if it is given, and are otherwise computed from the ledgers.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import select_columns, union_by_name
from rxledger.functions.scratch import new_scratch_path
from rxledger.operators import reports
from rxledger.operators.dimensions import build_brand_dimension
from rxledger.operators.divergence import (
    SCENARIOS,
    compute_all_scenarios,
    compute_scenario,
)
from rxledger.operators.profiles import profile_columns
from rxledger.operators.reports import BrandSelection
from rxledger.operators.revenue import build_revenue_fact
from rxledger.plans.dashboard import write_panels
from rxledger.queries import inputs
from rxledger.sources.ledgers import Ledgers

# Realistic user input: includes an apostrophe, an incorrectly cased name and a duplicate.
EXAMPLE_SELECTION = ("Vorquelix", "D'Ulvaxen", "zéphrunol", "Vorquelix")
DASHBOARD_SELECTIONS = {"all": None, "chosen": ("Vorquelix", "D'Ulvaxen")}


def serve_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write every panel from the warehouse, for all brands and for a subset, and return column profiles of the output."""
    warehouse, output = inputs.ensure_warehouse_built(
        spark, source, target
    ), output or new_scratch_path(spark, "dashboard")
    profile_exprs = {
        name: name for name in ("column_name", "row_count", "value_count", "total")
    }
    return union_by_name(
        select_columns(
            profile_columns(panel_df, totals=True),
            selection=f"'{selection}'",
            panel=f"'{panel}'",
            **profile_exprs,
        )
        for selection, brands in DASHBOARD_SELECTIONS.items()
        for panel, panel_df in write_panels(
            warehouse, f"{output}/{selection}", brands=brands
        ).items()
    )


def brand_list(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the brand names available for filtering."""
    if target:
        return reports.list_brand_names(
            inputs.read_published_table(spark, target, "dim_brands")
        )
    ledgers = Ledgers.in_folder(spark, source)
    return reports.list_brand_names(
        build_brand_dimension(ledgers.sales, ledgers.brands)
    )


def filter_brands(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = EXAMPLE_SELECTION,
    target: str | None = None,
) -> DataFrame:
    """Filter the governed revenue report to the selected brands."""
    if target:
        return reports.filter_by_brands(
            inputs.read_published_table(spark, target, "rpt_governed_revenue"), brands
        )
    ledgers = _load_brand_ledgers(spark, source, brands)
    return reports.filter_by_brands(
        reports.build_governed_report(build_revenue_fact(ledgers), ledgers.countries),
        brands,
    )


def divergence_kpis(
    spark: SparkSession,
    source: str,
    scenario: str | None = None,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Return the mean gap, maximum gap, and brand and country coverage for one scenario or for each scenario."""
    report_df = _load_divergence_report(spark, source, target, scenario, brands)
    return reports.compute_scenario_kpis(
        report_df, list(SCENARIOS) if scenario is None else [scenario], brands
    )


def detail_rebate_netting(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Compare each sale's revenue under four teams' definitions with the governed value."""
    return _load_scenario_detail(spark, source, target, "rebate_netting", brands)


def detail_chargeback_timing(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Compare each sale's accrual-basis and cash-basis revenue with the governed value."""
    return _load_scenario_detail(spark, source, target, "chargeback_timing", brands)


def detail_sellthrough(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Compare each sale's ship-in and sell-through units with the governed value."""
    return _load_scenario_detail(spark, source, target, "sellthrough_vs_shipin", brands)


def detail_returns_allocation(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Compare each sale's net revenue under both returns allocation methods with the governed value."""
    return _load_scenario_detail(spark, source, target, "returns_allocation", brands)


def detail_market_denominator(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Compare each sale's market share under three market definitions with the governed value."""
    return _load_scenario_detail(
        spark, source, target, "market_share_denominator", brands
    )


def governed_share_detail(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Return each sale's governed market share, units and market size."""
    return reports.share_detail(
        _governed(spark, source, target, reports.SHARE_DETAIL_COLUMNS, brands), brands
    )


def governed_revenue_detail(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Return each sale's governed gross revenue, deductions, net revenue and margin."""
    return reports.revenue_detail(
        _governed(spark, source, target, reports.REVENUE_DETAIL_COLUMNS, brands), brands
    )


def brand_summary(
    spark: SparkSession,
    source: str,
    brands: BrandSelection = None,
    target: str | None = None,
) -> DataFrame:
    """Aggregate the governed revenue report to one row per brand name."""
    return reports.brand_summary(
        _governed(spark, source, target, reports.SUMMARY_COLUMNS, brands), brands
    )


def _load_scenario_detail(
    spark: SparkSession,
    source: str,
    target: str | None,
    scenario: str,
    brands: BrandSelection,
) -> DataFrame:
    return reports.build_scenario_detail(
        _load_divergence_report(spark, source, target, scenario, brands),
        scenario,
        brands,
    )


def _load_divergence_report(
    spark: SparkSession,
    source: str,
    target: str | None,
    scenario: str | None,
    brands: BrandSelection,
) -> DataFrame:
    if target:
        return inputs.read_published_table(spark, target, "rpt_metric_divergence")
    ledgers = _load_brand_ledgers(spark, source, brands)
    return (
        compute_all_scenarios(ledgers)
        if scenario is None
        else compute_scenario(ledgers, scenario, "brand_name")
    )


def _governed(
    spark: SparkSession,
    source: str,
    target: str | None,
    columns: Collection[str],
    brands: BrandSelection,
) -> DataFrame:
    if target:
        return inputs.read_published_table(spark, target, "rpt_governed_revenue")
    return reports.governed_figures(_load_brand_ledgers(spark, source, brands), columns)


def _load_brand_ledgers(
    spark: SparkSession, source: str, brands: BrandSelection
) -> Ledgers:
    return reports.filter_ledgers_by_brands(Ledgers.in_folder(spark, source), brands)
