"""The governed report, and dashboard views over the governed and divergence reports.

Each view takes a report, either stored or computed on the fly, and the brand names selected
by the user. Passing ``None`` selects all brands with a non-null name.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.exact import cast_money, exact_divide, whole_money
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.joins import bloom_prefilter
from rxledger.functions.scratch import checkpoint, materialise
from rxledger.operators.dimensions import with_country_attributes
from rxledger.operators.divergence import SCENARIOS, validate_scenario
from rxledger.operators.revenue import (
    DEDUCTIONS,
    MONEY_COLUMNS,
    build_revenue_fact,
    get_extra_rebate_columns,
)
from rxledger.sources.ledgers import Ledgers

BrandSelection = Collection[str] | None

# Maps each governed report column to its source column in the fact table or country lookup.
GOVERNED_COLUMNS = {
    "sale_id": "sale_id",
    "brand_id": "brand_id",
    "brand_name": "brand_name",
    "therapeutic_class": "therapeutic_class",
    "sub_class": "sub_class",
    "country_id": "country_id",
    "country_name": "country_name",
    "region": "region",
    "sale_month": "sale_month",
    "gross_revenue": "gross_revenue",
    "govt_rebate_deduction": "govt_rebate_amount",
    "commercial_rebate_deduction": "commercial_rebate_amount",
    "chargeback_deduction": "chargeback_accrued",
    "returns_deduction": "returns_on_booking_month",
    "total_deductions": "total_deductions",
    "net_revenue": "net_revenue",
    "net_revenue_margin_pct": "net_revenue_margin_pct",
    "units_sold_ship_in": "units_sold",
    "free_sample_units": "free_sample_units",
    "units_sold_sellthrough": "units_sellthrough",
    "return_units": "return_units",
    "market_denominator_units": "sub_class_total_units",
    "market_share_pct": "market_share_pct_sub_class",
    "market_share_pct_branded_only": "market_share_pct_branded_only",
}
# Amounts are rounded independently, so the report's deductions may not sum to its total.
_ROUNDED_EXPRS = {
    **{column: whole_money(column) for column in MONEY_COLUMNS},
    "net_revenue_margin_pct": f"double(round({cast_money('net_revenue_margin_pct')}, 1))",
}

_DETAIL_SORT_KEYS = ("sale_month", "brand_name", "country_id")

# Governed report columns required by each view.
_DETAIL_KEY_COLUMNS = ("brand_name", "country_id", "sale_month")
SHARE_DETAIL_COLUMNS = (
    *_DETAIL_KEY_COLUMNS,
    "units_sold_ship_in",
    "market_denominator_units",
    "market_share_pct",
)
REVENUE_DETAIL_COLUMNS = (
    *_DETAIL_KEY_COLUMNS,
    "gross_revenue",
    *(f"{deduction.name}_deduction" for deduction in DEDUCTIONS),
    "net_revenue",
    "net_revenue_margin_pct",
)
SUMMARY_COLUMNS = (*REVENUE_DETAIL_COLUMNS, "units_sold_ship_in", "market_share_pct")

# Divergence report columns that the detail views show alongside the scenario-specific ones.
_GOVERNED_METRIC_COLUMNS = (
    "governed_net_revenue",
    "governed_units_sold",
    "governed_market_share_pct",
)

# Output columns of each detail view after brand, country and month, as expressions over the divergence report.
SCENARIO_DETAILS = {
    "rebate_netting": {
        "team_a": whole_money("s1_team_a_no_rebates"),
        "team_b": whole_money("s1_team_b_govt_only"),
        "team_c": whole_money("s1_team_c_govt_and_commercial"),
        "team_d": whole_money("s1_team_d_all_deductions"),
        "governed_net_revenue": whole_money("governed_net_revenue"),
        "variance_pct": "s1_variance_pct",
    },
    "chargeback_timing": {
        "accrual_basis": whole_money("s2_accrual_basis"),
        "cash_basis": whole_money("s2_cash_basis"),
        "governed_net_revenue": whole_money("governed_net_revenue"),
        "variance_pct": "s2_variance_pct",
    },
    "sellthrough_vs_shipin": {
        "ship_in_units": "s3_ship_in_units",
        "sellthrough_units": "s3_sellthrough_units",
        "governed_units_sold": "governed_units_sold",
        "variance_pct": "s3_variance_pct",
    },
    "returns_allocation": {
        "booking_month_net": whole_money("s4_returns_on_booking_month"),
        "return_month_net": whole_money("s4_returns_on_return_month"),
        "governed_net_revenue": whole_money("governed_net_revenue"),
        "variance_pct": "s4_variance_pct",
    },
    "market_share_denominator": {
        "share_sub_class": "s5_market_share_sub_class",
        "share_branded_only": "s5_market_share_branded_only",
        "share_total_class": "s5_market_share_total_class",
        "governed_share": "governed_market_share_pct",
        "spread_pp": "s5_market_share_spread_pp",
    },
}


def build_governed_report(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Prepare the fact table for reporting tools: add country attributes and round money to whole units.

    Each extra rebate type in the fact table adds a deduction column after the standard ones.
    """
    extra_exprs = {
        f"{name}_deduction": whole_money(column)
        for name, column in get_extra_rebate_columns(fact).items()
    }
    return _project_report_columns(
        with_country_attributes(fact, countries), GOVERNED_COLUMNS, **extra_exprs
    )


def governed_figures(ledgers: Ledgers, columns: Collection[str]) -> DataFrame:
    """Compute the given fact-derived ``columns`` of the governed report, reading only the required ledgers."""
    return _project_report_columns(
        build_revenue_fact(ledgers, [GOVERNED_COLUMNS[column] for column in columns]),
        columns,
    )


def sort_for_display(
    df: DataFrame, *columns: str, in_ranges: bool = False
) -> DataFrame:
    """Sort ascending with nulls last, breaking ties by input partition ID so a skewed key can span many tasks.

    Set ``in_ranges`` if ``df`` is already range-partitioned by ``columns``, to sort within partitions only.
    """
    sort_order = [F.asc_nulls_last(column) for column in columns]
    return (
        df.sortWithinPartitions(*sort_order)
        if in_ranges
        else df.orderBy(*sort_order, F.spark_partition_id())
    )


def list_brand_names(df: DataFrame) -> DataFrame:
    """Return the sorted distinct brand names. A trailing null represents brands missing from the lookup."""
    return df.select("brand_name").distinct().orderBy(F.asc_nulls_last("brand_name"))


def filter_by_brands(report: DataFrame, names: BrandSelection = None) -> DataFrame:
    """Filter to the selected brands. Names are matched as literals, and an empty selection returns no rows."""
    if isinstance(names, str):
        raise TypeError("Select brands with a list of names, not with a single string")
    return (
        filter_not_null(report, "brand_name")
        if names is None
        else report.filter(F.col("brand_name").isin(list(names)))
    )


def filter_ledgers_by_brands(ledgers: Ledgers, names: BrandSelection) -> Ledgers:
    """Filter the ledgers to the rows required to compute the selected brands' metrics.

    The selected brands and their sales are materialised first, then used to Bloom-filter the other ledgers
    at scan time, avoiding a full shuffle. The few false-positive sales from other brands get a null brand name.
    """
    if names is None:
        return ledgers
    brands = materialise(filter_by_brands(ledgers.brands, names))

    def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        return bloom_prefilter(df, keys_df, [key])

    sales = materialise(prefilter_by_key(ledgers.sales, brands, "brand_id"))
    # Returns are left unfiltered because they are matched both by sale and by brand, country and return month.
    filter_specs = {
        "raw_rebates_govt": (sales, "sale_id"),
        "raw_rebates_commercial": (sales, "sale_id"),
        "raw_chargebacks_accrual": (sales, "sale_id"),
        "raw_distributor_sellthrough": (sales, "sale_id"),
        "raw_chargebacks_actual": (brands, "brand_id"),
        "raw_market_units": (brands, "therapeutic_class"),
    }
    filtered_ledgers = Ledgers(
        lambda name: (
            prefilter_by_key(ledgers[name], *filter_specs[name])
            if name in filter_specs
            else ledgers[name]
        )
    )
    return filtered_ledgers.replacing(raw_sales=sales, brand_lookup=brands)


def compute_scenario_kpis(
    divergence: DataFrame,
    scenarios: Sequence[str] = tuple(SCENARIOS),
    names: BrandSelection = None,
) -> DataFrame:
    """Return one KPI row per scenario with its mean and maximum gap and distinct brand and country counts."""
    gap_columns = {name: SCENARIOS[validate_scenario(name)].gap for name in scenarios}
    partial_aggs = {}
    for gap_column in gap_columns.values():
        # Gaps have one decimal place, so scaling by 10 gives integers that sum exactly.
        partial_aggs[f"{gap_column}_tenths"] = f"sum(rint({gap_column} * 10))"
        partial_aggs[f"{gap_column}_count"] = f"count({gap_column})"
        partial_aggs[f"{gap_column}_max"] = f"max({gap_column})"
    # Two distinct counts expand the input threefold, so pre-aggregate by brand and country.
    brand_country_df = aggregate_by(
        filter_by_brands(divergence, names), ["brand_id", "country_id"], **partial_aggs
    )

    def build_kpi_expr(name: str, gap_column: str) -> str:
        mean_expr = exact_divide(
            f"sum({cast_money(f'{gap_column}_tenths')})",
            f"sum({gap_column}_count) * 10",
            1,
        )
        return f"('{name}' AS scenario, double({mean_expr}) AS avg_variance, max({gap_column}_max) AS max_variance)"

    kpis_df = aggregate_by(
        brand_country_df,
        [],
        headlines=f"array({', '.join(build_kpi_expr(name, gap_column) for name, gap_column in gap_columns.items())})",
        brand_count="count(DISTINCT brand_id)",
        country_count="count(DISTINCT country_id)",
    )
    return kpis_df.selectExpr("inline(headlines)", "brand_count", "country_count")


def get_scenario_columns(scenarios: Sequence[str]) -> list[str]:
    """Return the divergence report columns required by the given scenarios' detail views."""
    scenario_specs = [
        SCENARIOS[validate_scenario(name)] for name in dict.fromkeys(scenarios)
    ]
    return [
        *_DETAIL_KEY_COLUMNS,
        *_GOVERNED_METRIC_COLUMNS,
        *(
            column
            for metric_columns, gap_column in scenario_specs
            for column in (*metric_columns, gap_column)
        ),
    ]


def range_partition_scenarios(
    divergence: DataFrame, scenarios: Sequence[str], names: BrandSelection = None
) -> DataFrame:
    """Range-partition the input to the scenario detail views by their shared sort keys, and checkpoint it.

    Partitions are left unsorted so that each view holds only its own columns in memory while sorting.
    """
    df = _format_sale_month(
        filter_by_brands(divergence, names).select(*get_scenario_columns(scenarios))
    )
    return checkpoint(
        df.repartitionByRange(
            *map(F.asc_nulls_last, _DETAIL_SORT_KEYS), F.spark_partition_id()
        )
    )


def build_scenario_detail(
    divergence: DataFrame,
    scenario: str,
    names: BrandSelection = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Build the sale-level view of one scenario: the alternative metrics, the governed metric and the gap.

    To share one shuffle across views, pass the output of :func:`range_partition_scenarios` and set ``in_ranges``.
    """
    return _build_detail_view(
        select_columns(
            divergence,
            *_DETAIL_KEY_COLUMNS,
            **SCENARIO_DETAILS[validate_scenario(scenario)],
        ),
        names,
        in_ranges,
    )


def share_detail(report: DataFrame, names: BrandSelection = None) -> DataFrame:
    """Return the governed market share per sale, with its numerator and denominator."""
    return _build_detail_view(
        report.select(*SHARE_DETAIL_COLUMNS).withColumnRenamed(
            "units_sold_ship_in", "units_sold"
        ),
        names,
    )


def revenue_detail(report: DataFrame, names: BrandSelection = None) -> DataFrame:
    """Return the governed gross-to-net breakdown and margin per sale."""
    return _build_detail_view(report.select(*REVENUE_DETAIL_COLUMNS), names)


def brand_summary(report: DataFrame, names: BrandSelection = None) -> DataFrame:
    """Aggregate by brand name across all months: revenue in millions, units, and mean margin and share.

    The means are unweighted and all inputs are already rounded, matching what a user would get by
    aggregating the report directly. Use the named metrics for weighted values.
    """

    def build_mean_expr(column: str) -> str:
        # Avoid summing doubles: with very large percentages, the total would depend on row order.
        hundredths_expr = f"rint({column} * 100)"
        sum_expr = f"sum(coalesce(try_cast({hundredths_expr} AS bigint), {cast_money(hundredths_expr)}))"
        return f"double({exact_divide(sum_expr, f'count({column}) * 100', 1)})"

    summary_df = aggregate_by(
        filter_by_brands(report, names),
        ["brand_name"],
        gross_revenue_m=cast_money(exact_divide("sum(gross_revenue)", "1000000", 2)),
        net_revenue_m=cast_money(exact_divide("sum(net_revenue)", "1000000", 2)),
        avg_margin_pct=build_mean_expr("net_revenue_margin_pct"),
        total_units_sold="sum(units_sold_ship_in)",
        avg_market_share_pct=build_mean_expr("market_share_pct"),
    )
    return summary_df.orderBy("brand_name")


def _project_report_columns(
    fact: DataFrame, columns: Collection[str], **extra_exprs: str
) -> DataFrame:
    source_columns = {column: GOVERNED_COLUMNS[column] for column in columns}
    return select_columns(
        fact,
        **{
            column: _ROUNDED_EXPRS.get(source, source)
            for column, source in source_columns.items()
        },
        **extra_exprs,
    )


def _build_detail_view(
    df: DataFrame, names: BrandSelection, in_ranges: bool = False
) -> DataFrame:
    filtered_df = filter_by_brands(df if in_ranges else _format_sale_month(df), names)
    return sort_for_display(
        filtered_df, *_DETAIL_SORT_KEYS, in_ranges=in_ranges
    ).withColumnRenamed("sale_month", "month")


def _format_sale_month(df: DataFrame) -> DataFrame:
    return with_columns(df, sale_month="date_format(sale_month, 'yyyy-MM')")
