"""Measure how a sale's metrics diverge when teams define them differently.

Each scenario is a function that adds its alternative metrics, and the gap between them, to the
governed fact table. Gaps are relative to a signed base, so negative revenue gives a negative gap.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from rxledger.functions.exact import cast_money, cast_money_or_zero, percent
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.joins import (
    KeySample,
    SkewSource,
    join_totals,
    estimate_key_sizes,
    sample_for_skew,
    sum_by_key,
)
from rxledger.functions.periods import period_start
from rxledger.functions.windows import over
from rxledger.operators.dimensions import with_brand_attributes
from rxledger.operators.market import (
    get_market_join_keys,
    with_class_size,
    with_segment,
)
from rxledger.operators.revenue import (
    MONEY_COLUMNS,
    SALE_KEY_COLUMNS,
    build_revenue_fact,
)
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import (
    BRAND_COUNTRY_MONTH_KEYS,
    BRAND_COUNTRY_KEYS,
    SALE_ATTRIBUTE_COLUMNS,
)


class Scenario(NamedTuple):
    """Names of the report columns that hold a scenario's alternative metrics and the gap between them."""

    figures: tuple[str, ...]
    gap: str


SCENARIOS = {
    "rebate_netting": Scenario(
        (
            "s1_team_a_no_rebates",
            "s1_team_b_govt_only",
            "s1_team_c_govt_and_commercial",
            "s1_team_d_all_deductions",
        ),
        "s1_variance_pct",
    ),
    "chargeback_timing": Scenario(
        ("s2_accrual_basis", "s2_cash_basis"), "s2_variance_pct"
    ),
    "sellthrough_vs_shipin": Scenario(
        ("s3_ship_in_units", "s3_sellthrough_units"), "s3_variance_pct"
    ),
    "returns_allocation": Scenario(
        ("s4_returns_on_booking_month", "s4_returns_on_return_month"), "s4_variance_pct"
    ),
    "market_share_denominator": Scenario(
        (
            "s5_market_share_sub_class",
            "s5_market_share_branded_only",
            "s5_market_share_total_class",
        ),
        "s5_market_share_spread_pp",
    ),
}

_REVENUE_AFTER_REBATES = "gross_revenue - govt_rebate_amount - commercial_rebate_amount"
# Derived from net revenue so that any additional rebate types are deducted too.
_REVENUE_BEFORE_RETURNS = "net_revenue + returns_on_booking_month"


def validate_scenario(name: str) -> str:
    """Return ``name`` if it is a known scenario, otherwise raise ``ValueError``."""
    if name not in SCENARIOS:
        raise ValueError(
            f"Unknown scenario {name!r}; choose from {', '.join(SCENARIOS)}"
        )
    return name


def _percent_gap(base: str, other: str) -> str:
    return percent(f"abs({base} - {other})", base, 1)


def with_monthly_receipts_and_returns(
    fact: DataFrame,
    receipts: DataFrame | None = None,
    returns: DataFrame | None = None,
    like: SkewSource = None,
) -> DataFrame:
    """Add receipt and return totals for each sale's brand, country and month, regardless of the originating sale.

    Receipts are summed into ``chargeback_cash`` and returns into ``returns_on_return_month``. Every sale
    in a brand-country-month gets the full total, and amounts in a month with no sales are dropped.
    """
    sources_by_column = {}
    if receipts is not None:
        sources_by_column["chargeback_cash"] = select_columns(
            receipts,
            *BRAND_COUNTRY_KEYS,
            sale_month="receipt_month",
            amount="chargeback_actual",
        )
    if returns is not None:
        sources_by_column["returns_on_return_month"] = select_columns(
            returns,
            *BRAND_COUNTRY_KEYS,
            sale_month="return_month",
            amount="return_value",
        )
    amount_dfs = [
        df.withColumnRenamed("amount", column)
        for column, df in sources_by_column.items()
    ]
    joined_df = join_totals(
        fact,
        BRAND_COUNTRY_MONTH_KEYS,
        *amount_dfs,
        like=like,
        spread_by=SALE_ATTRIBUTE_COLUMNS,
    )
    return with_columns(
        joined_df,
        **{column: cast_money_or_zero(column) for column in sources_by_column},
    )


def rebate_netting(fact: DataFrame) -> DataFrame:
    """Compare four teams' revenue definitions, each with one more deduction than the last. None deducts returns."""
    team_columns = ", ".join(SCENARIOS["rebate_netting"].figures)
    comparison_df = with_columns(
        fact,
        s1_team_a_no_rebates=cast_money("gross_revenue"),
        s1_team_b_govt_only="gross_revenue - govt_rebate_amount",
        s1_team_c_govt_and_commercial=_REVENUE_AFTER_REBATES,
        s1_team_d_all_deductions=_REVENUE_BEFORE_RETURNS,
        governed_net_revenue="net_revenue",
        lowest=f"least({team_columns})",
        highest=f"greatest({team_columns})",
        s1_variance_pct=_percent_gap("lowest", "highest"),
    )
    return comparison_df.drop("lowest", "highest")


def chargeback_timing(fact: DataFrame) -> DataFrame:
    """Compare accrual-basis and cash-basis chargebacks. Requires :func:`with_monthly_receipts_and_returns`."""
    return with_columns(
        fact,
        s2_accrual_basis=_REVENUE_BEFORE_RETURNS,
        s2_cash_basis=f"{_REVENUE_BEFORE_RETURNS} + chargeback_accrued - chargeback_cash",
        governed_net_revenue="net_revenue",
        s2_variance_pct=_percent_gap("s2_accrual_basis", "s2_cash_basis"),
    )


def sellthrough_vs_shipin(fact: DataFrame) -> DataFrame:
    """Compare units shipped to distributors (ship-in) with units sold by them (sell-through)."""
    return with_columns(
        fact,
        s3_ship_in_units="units_sold",
        s3_sellthrough_units="units_sellthrough",
        governed_units_sold="units_sold",
        s3_variance_pct=_percent_gap("units_sold", "units_sellthrough"),
    )


def returns_allocation(fact: DataFrame) -> DataFrame:
    """Compare allocating returns to the sale month or the return month. Requires :func:`with_monthly_receipts_and_returns`."""
    return with_columns(
        fact,
        s4_returns_on_booking_month="net_revenue",
        s4_returns_on_return_month=f"{_REVENUE_BEFORE_RETURNS} - returns_on_return_month",
        governed_net_revenue="net_revenue",
        s4_variance_pct=_percent_gap("net_revenue", "s4_returns_on_return_month"),
    )


def market_share_denominator(
    fact: DataFrame, market: DataFrame, like: SkewSource = None, roll_up: bool = False
) -> DataFrame:
    """Compare market share of the sub-class, of the class's branded molecules, and of the whole class.

    The gap is the spread of the rounded shares in percentage points, or 0 if all shares are null.
    """
    share_columns = ", ".join(SCENARIOS["market_share_denominator"].figures)
    spread_expr = f"{cast_money(f'greatest({share_columns})')} - {cast_money(f'least({share_columns})')}"
    comparison_df = with_columns(
        with_class_size(fact, market, like, roll_up),
        branded_only_market_units="coalesce(branded_class_units, 0)",
        total_class_market_units="coalesce(total_class_units, 0)",
        s5_market_share_sub_class="market_share_pct_sub_class",
        s5_market_share_branded_only=percent("units_sold", "branded_class_units", 2),
        s5_market_share_total_class=percent("units_sold", "total_class_units", 2),
        governed_market_share_pct="market_share_pct_sub_class",
        s5_market_share_spread_pp=f"coalesce(double(round({spread_expr}, 1)), 0)",
    )
    return comparison_df.drop("branded_class_units", "total_class_units")


def select_join_keys(ledgers: Ledgers) -> DataFrame:
    """Select each sale's brand, country, month and class, to detect hot keys without computing the full fact table."""
    return build_revenue_fact(ledgers, [*BRAND_COUNTRY_MONTH_KEYS, "therapeutic_class"])


def sample_join_keys(ledgers: Ledgers) -> KeySample:
    """Detect hot keys for every join in the fact table and :func:`build_divergence_report`, in one pass over sales.

    Only the sampled sales are joined to the brand lookup.
    """
    sample = with_segment(
        with_brand_attributes(sample_for_skew(ledgers.sales), ledgers.brands)
    )
    return estimate_key_sizes(
        sample,
        [["brand_id"], ["sale_id"], BRAND_COUNTRY_MONTH_KEYS, *get_market_join_keys()],
    )


def build_divergence_report(
    fact: DataFrame,
    receipts: DataFrame,
    returns: DataFrame,
    market: DataFrame,
    keys: DataFrame | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Build a per-sale report of all five scenarios, with their inputs and the governed metrics.

    The fact table already holds everything keyed by sale, so only two joins remain. Unless it is materialised,
    pass :func:`select_join_keys` as ``keys``; otherwise each join recomputes it just to detect hot keys.
    Pass the ``sample`` used to build the fact table to reuse its hot keys and skip detection.
    """
    like = sample or (fact if keys is None else keys)
    comparison_df = (
        market_share_denominator(
            with_monthly_receipts_and_returns(fact, receipts, returns, like),
            market,
            like,
            roll_up=keys is not None,
        )
        .transform(rebate_netting)
        .transform(chargeback_timing)
        .transform(sellthrough_vs_shipin)
        .transform(returns_allocation)
    )
    return comparison_df.selectExpr(
        "sale_id",
        "brand_id",
        "brand_name",
        "therapeutic_class",
        "sub_class",
        "country_id",
        "sale_month",
        "gross_revenue",
        "units_sold AS paid_units_shipped",
        "free_sample_units AS free_sample_units_shipped",
        "govt_rebate_amount AS govt_rebate",
        "commercial_rebate_amount AS commercial_rebate",
        "chargeback_accrued AS chargeback_accrual",
        "chargeback_cash",
        "units_sellthrough AS sellthrough_units",
        "returns_on_booking_month",
        "returns_on_return_month",
        "sub_class_total_units AS sub_class_market_units",
        "branded_only_market_units",
        "total_class_market_units",
        *(column for scenario in SCENARIOS.values() for column in scenario.figures),
        "governed_net_revenue",
        "governed_units_sold",
        "governed_market_share_pct",
        *(scenario.gap for scenario in SCENARIOS.values()),
    )


def compute_all_scenarios(ledgers: Ledgers) -> DataFrame:
    """Run :func:`build_divergence_report` directly from the source ledgers."""
    fact = build_revenue_fact(ledgers)
    return build_divergence_report(
        fact,
        ledgers.receipts,
        ledgers.returns,
        ledgers.market,
        select_join_keys(ledgers),
    )


def compute_scenario(ledgers: Ledgers, scenario: str, *fact_columns: str) -> DataFrame:
    """Compute one scenario's report columns and any ``fact_columns`` per sale, reading only the required ledgers."""

    def build_fact(*required_columns: str) -> DataFrame:
        return build_revenue_fact(
            ledgers, [*SALE_KEY_COLUMNS, *required_columns, *fact_columns]
        )

    match validate_scenario(scenario):
        case "rebate_netting":
            return rebate_netting(build_fact(*MONEY_COLUMNS))
        case "chargeback_timing":
            return chargeback_timing(
                with_monthly_receipts_and_returns(
                    build_fact(*MONEY_COLUMNS),
                    receipts=ledgers.receipts,
                    like=ledgers.sales,
                )
            )
        case "sellthrough_vs_shipin":
            return sellthrough_vs_shipin(build_fact("units_sold", "units_sellthrough"))
        case "returns_allocation":
            return returns_allocation(
                with_monthly_receipts_and_returns(
                    build_fact(*MONEY_COLUMNS),
                    returns=ledgers.returns,
                    like=ledgers.sales,
                )
            )
        case _:
            shares_df = build_fact(
                "therapeutic_class", "units_sold", "market_share_pct_sub_class"
            )
            return market_share_denominator(
                shares_df, ledgers.market, select_join_keys(ledgers), roll_up=True
            )


def compare_rebate_timing(
    fact: DataFrame, govt_rebates: DataFrame, commercial_rebates: DataFrame
) -> DataFrame:
    """Compare net revenue per brand-country-month with rebates allocated to the sale month (governed) or the booking month.

    Groups with no sales are included with a governed net revenue of 0, so that every booked rebate is
    reported. If every sale in a group has null gross revenue, net revenue is null on both bases.
    """
    earned_rebates_expr = (
        "IF(net_revenue IS NULL, NULL, govt_rebate_amount + commercial_rebate_amount)"
    )
    monthly_totals_df = sum_by_key(
        BRAND_COUNTRY_MONTH_KEYS,
        select_columns(
            fact,
            *BRAND_COUNTRY_MONTH_KEYS,
            "net_revenue",
            earned=earned_rebates_expr,
            sales="1",
        ),
        select_columns(
            govt_rebates,
            *BRAND_COUNTRY_KEYS,
            sale_month="rebate_month",
            booked="govt_rebate_amount",
        ),
        select_columns(
            commercial_rebates,
            *BRAND_COUNTRY_KEYS,
            sale_month="rebate_month",
            booked="commercial_rebate_amount",
        ),
    )
    return select_columns(
        filter_not_null(monthly_totals_df, *BRAND_COUNTRY_MONTH_KEYS),
        *BRAND_COUNTRY_KEYS,
        month="sale_month",
        sale_month_net=cast_money("IF(sales IS NULL, 0, net_revenue)"),
        booking_month_net="sale_month_net + coalesce(earned, 0) - coalesce(booked, 0)",
        variance_pct=_percent_gap("sale_month_net", "booking_month_net"),
    )


def compute_yearly_gap_persistence(report: DataFrame) -> DataFrame:
    """Compute how much of a brand's sale-level gap remains in its yearly total, per scenario.

    Timing differences mostly cancel out within the year, while definition differences persist.
    Each scenario's first and last metrics are compared. Market shares are non-additive and are excluded.
    """
    difference_exprs = {
        name: f"{metric_columns[-1]} - {metric_columns[0]}"
        for name, (metric_columns, _) in SCENARIOS.items()
        if name != "market_share_denominator"
    }
    agg_exprs = {
        name: f"struct({cast_money(f'sum(abs({difference}))')} AS by_sale, {cast_money(f'sum({difference})')} AS by_year)"
        for name, difference in difference_exprs.items()
    }
    keys = ["brand_id", "year_start"]
    yearly_df = aggregate_by(
        filter_not_null(
            with_columns(report, year_start=period_start("sale_month", "year")), *keys
        ),
        keys,
        **agg_exprs,
    )
    return select_columns(
        yearly_df.unpivot(keys, list(agg_exprs), "scenario", "gap"),
        "scenario",
        *keys,
        gap_by_sale="gap.by_sale",
        gap_by_year="gap.by_year",
        persisting_pct=percent("abs(gap.by_year)", "gap.by_sale", 1),
    )


def get_top_divergent_sales(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sales by absolute gap, per scenario and country.

    Spark applies the limit within each task first, so only each task's top rows are shuffled, even for a large country.
    """
    gap_columns = ", ".join(scenario.gap for scenario in SCENARIOS.values())
    # Use the scenario index during the sort, and map it to a name only after the top-N filter.
    exploded_df = filter_not_null(report, "country_id").selectExpr(
        *SALE_KEY_COLUMNS, f"posexplode(array({gap_columns})) AS (number, variance)"
    )
    order_by = "abs(variance) DESC, sale_id NULLS LAST, brand_id NULLS LAST, sale_month NULLS LAST, variance"
    row_number_expr = f"row_number() {over(['country_id', 'number'], order_by)}"
    top_sales_df = with_columns(
        filter_not_null(exploded_df, "variance"), position=row_number_expr
    ).filter(f"position <= {top_n:d}")
    scenario_name_expr = f"array({', '.join(map(repr, SCENARIOS))})[number] AS scenario"
    return top_sales_df.selectExpr(
        scenario_name_expr,
        "country_id",
        "position",
        "sale_id",
        "brand_id",
        "sale_month",
        "variance",
    )


def estimate_gap_quantiles(report: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each scenario's gap per country, using mergeable sketches.

    An estimate's rank is off by at most ``rank_error`` times the number of values.
    """
    accuracy = round(1 / rank_error)
    quantile_exprs = {
        name: f"struct(count({gap_column}) AS n, percentile_approx({gap_column}, array(0.5, 0.9, 0.99), {accuracy}) AS points)"
        for name, (_, gap_column) in SCENARIOS.items()
    }
    quantiles_df = aggregate_by(
        filter_not_null(report, "country_id"), ["country_id"], **quantile_exprs
    )
    return select_columns(
        quantiles_df.unpivot("country_id", list(SCENARIOS), "scenario", "gaps").filter(
            "gaps.n > 0"
        ),
        "scenario",
        "country_id",
        n="gaps.n",
        p50="gaps.points[0]",
        p90="gaps.points[1]",
        p99="gaps.points[2]",
    )
