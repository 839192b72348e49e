"""Test the analysis and audit queries on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rxledger.queries.catalogue import build_query_registry
from rxledger.sources.schemas import ENTRY_COLUMNS
from tests.comparing import assert_same_rows, collect_by_key
from tests.samples import brand, country, month, write_tables

QUERIES = build_query_registry()
JAN, FEB, MAR, APR = map(month, range(1, 5))
GOVT = "raw_rebates_govt"
COMMERCIAL = "raw_rebates_commercial"
RETURNS = "raw_returns"
ACCRUALS = "raw_chargebacks_accrual"
RECEIPTS = "raw_chargebacks_actual"
REPORTS = "raw_distributor_sellthrough"


def make_ledger_entry(ledger, sale_id, amount, booked=JAN, own_id="e", **overrides):
    """Return a (table name, row) pair, defaulting to brand A and country XA."""
    row = dict(zip(ENTRY_COLUMNS[ledger], (own_id, booked, amount)))
    return (
        ledger,
        row | {"sale_id": sale_id, "brand_id": "A", "country_id": "XA"} | overrides,
    )


def make_sale(sale_id, gross, booked=JAN, units=None, **overrides):
    return make_ledger_entry(
        "raw_sales", sale_id, gross, booked, paid_units_shipped=units, **overrides
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *rows):
        tables = {
            "brand_lookup": [brand("A"), brand("B", sub_class="K2")],
            "country_lookup": [country("XA"), country("XB")],
        }
        for table, row in rows:
            tables.setdefault(table, []).append(row)
        return QUERIES[name](spark, write_tables(tmp_path, **tables))

    return run_query


def test_units_are_valued_at_standard_price_of_ten(run):
    rows = make_sale("s", 28, units=3, free_sample_units_shipped=9), make_sale(
        "t", 5, units=1, brand_id="Z"
    )
    valued_df = run(
        "value_units", *rows, make_ledger_entry(RETURNS, "s", -19, return_units=-2)
    )
    assert collect_by_key(
        valued_df, "entry_id", "source", "valued_amount", "difference"
    ) == {
        "s": ("sale", 30, -2),
        "t": ("sale", None, None),
        "e": ("return", -20, 1),
    }


def test_net_revenue_per_unit_is_a_ratio_of_yearly_sums(run):
    sales = (
        make_sale("s", 60, units=150),
        make_sale("t", 150, MAR, 50),
        make_sale("u", 5, month(13), 0),
    )
    prices_df = run(
        "metric_net_revenue_per_unit",
        *sales,
        make_ledger_entry(RETURNS, "s", 9, return_units=70),
    )
    assert collect_by_key(prices_df, "year_start", "net_revenue_per_unit") == {
        JAN: Decimal("1.01"),
        month(13): None,
    }


def test_returns_reserve_applies_historical_development_factors(run):
    returns = [
        (22, 22, 10),
        (22, 23, 10),
        (22, 24, 5),
        (23, 23, 30),
        (23, 24, 10),
        (24, 24, 8),
    ]
    after_cutoff = (24, 25, 99)
    before_sale = (23, 22, 99)
    returns += [after_cutoff, before_sale]
    rows = [
        make_ledger_entry(
            RETURNS, "s", value, month(returned), original_sale_month=month(sold)
        )
        for sold, returned, value in returns
    ]
    # The development factors are (20 + 40) / (10 + 30) = 1.5 for the first month and 25 / 20 = 1.25 for the second.
    reserve_df = run("returns_reserve", *rows)
    assert collect_by_key(
        reserve_df,
        "original_sale_month",
        "known_value",
        "development_factor",
        "ultimate_value",
    ) == {
        month(22): (25, 1, 25),
        month(23): (40, pytest.approx(1.25), pytest.approx(50)),
        month(24): (8, pytest.approx(1.875), pytest.approx(15)),
    }


def test_stock_ageing_uses_fifo_and_does_not_carry_oversold_units_forward(run):
    movements = [(JAN, 10, 25), (FEB, 30, 5), (MAR, 20, -4), (month(5), 7, 28)]
    rows = [
        make_ledger_entry(
            REPORTS, "s", sold, booked, units_shipped_to_distributor=shipped
        )
        for booked, shipped, sold in movements
    ]
    lots_df = run("distributor_stock_ageing", *rows)
    assert collect_by_key(lots_df, "shipped_month", "units_left", "age_months") == {
        MAR: (17, 2),
        month(5): (7, 0),
    }


def test_break_is_explained_by_the_closest_deduction(run):
    rows = (
        make_sale("s", 1000),
        make_ledger_entry(GOVT, "s", 100),
        make_ledger_entry(COMMERCIAL, "s", 100),
        make_ledger_entry(ACCRUALS, "s", 50),
    )
    gl_rows = [
        {"brand_id": "A", "country_id": "XA", "gl_month": JAN, "gl_net_revenue": net}
        for net in (755, 803, 850, 500)
    ]
    explained_df = run(
        "explain_gl_breaks", *rows, *(("finance_gl", row) for row in gl_rows)
    )
    assert collect_by_key(
        explained_df, "gl_net_revenue", "gap", "likely_cause", "residual"
    ) == {
        803: (53, "chargeback", 3),
        850: (100, "govt_rebate", 0),
        500: (-250, "unexplained", -250),
    }


def test_liability_is_carried_across_a_month_without_entries(run):
    accruals = make_ledger_entry(ACCRUALS, "s", 100), make_ledger_entry(
        ACCRUALS, "t", 40, FEB
    )
    receipts = (
        make_ledger_entry(RECEIPTS, "s", 30, FEB),
        make_ledger_entry(RECEIPTS, "s", 120, APR),
        make_ledger_entry(RECEIPTS, "s", 5, None),
    )
    balances_df = run("chargeback_liability", *accruals, *receipts)
    assert collect_by_key(
        balances_df,
        "month",
        "opening_balance",
        "accrued",
        "received",
        "closing_balance",
    ) == {
        JAN: (0, 100, 0, 100),
        FEB: (100, 40, 30, 110),
        APR: (110, 0, 120, -10),
    }


def test_lag_triangle_accumulates_negative_lags_first(run):
    claims = [(JAN, 10), (MAR, 20), (MAR, 20), (month(14), 10), (APR, None)]
    receipts = [
        make_ledger_entry(RECEIPTS, "s", value, receipt_month, original_sale_month=FEB)
        for receipt_month, value in claims
    ]
    triangle_df = run("deduction_lag_triangle", *receipts)
    assert collect_by_key(
        triangle_df,
        "lag_months",
        "entries",
        "amount",
        "cumulative_amount",
        "cumulative_pct",
    ) == {
        -1: (1, 10, 10, 16.67),
        1: (2, 40, 50, 83.33),
        12: (1, 10, 60, 100),
    }


def test_rollup_weights_margins_and_distinguishes_subtotals_from_null_keys(run):
    rows = (
        make_sale("s", 100),
        make_sale("t", 300, brand_id="B", country_id="XB"),
        make_sale("u", 400, brand_id="Z"),
    )
    rollup_rows = run(
        "metrics_rollup", *rows, make_ledger_entry(GOVT, "s", 50)
    ).collect()
    margins = {
        (row.product_level, row.therapeutic_class, row.sub_class): row.margin_pct
        for row in rollup_rows
        if not row.geo_level
    }
    groups = (0, None, None), (1, None, None), (1, "K", None), (2, "K", "K1")
    assert [margins[group] for group in groups] == [93.75, 100, 87.5, 50]
    assert sum(row.net_revenue for row in rollup_rows) == 12 * 750


def test_growth_is_null_when_prior_period_is_missing(run):
    rows = (
        make_sale("s", -100),
        make_sale("t", 50, FEB),
        make_sale("u", 80, APR),
        make_sale("v", 75, month(14)),
    )
    assert collect_by_key(
        run("metrics_period_growth", *rows),
        "sale_month",
        "month_growth_pct",
        "year_growth_pct",
    ) == {
        JAN: (None, None),
        FEB: (150, None),
        APR: (None, None),
        month(14): (None, 50),
    }


def test_waterfall_excludes_sales_with_null_gross_revenue(run):
    rows = [make_sale("s", 200), make_sale("t", 100, MAR), make_sale("u", None)]
    rows += [
        make_ledger_entry(GOVT, "s", 50),
        make_ledger_entry(GOVT, "u", 99),
        make_ledger_entry(RETURNS, "t", 1),
    ]
    assert collect_by_key(
        run("gross_to_net_waterfall", *rows),
        "step",
        "step_no",
        "amount",
        "remaining",
        "pct_of_gross",
    ) == {
        "gross": (1, 300, 300, 100),
        "govt_rebate": (2, -50, 250, -16.67),
        "commercial_rebate": (3, 0, 250, 0),
        "chargeback": (4, 0, 250, 0),
        "returns": (5, -1, 249, -0.33),
    }


def test_bridge_accounts_for_market_entries_and_exits(run):
    next_jan = month(13)
    continuing_rows = (
        make_sale("s", 100, units=10),
        make_ledger_entry(GOVT, "s", 10),
        make_sale("t", 180, next_jan, 15),
        make_ledger_entry(GOVT, "t", 25),
    )
    entry_exit_rows = make_sale("left", 40, units=4, country_id="XB"), make_sale(
        "entered", 7, next_jan, 1, country_id=None
    )
    credit_rows = make_sale("u", 9, units=1, country_id="XC"), make_sale(
        "v", -2, next_jan, -1, country_id="XC"
    )
    bridge_df = run(
        "net_revenue_bridge",
        *continuing_rows,
        *entry_exit_rows,
        *credit_rows,
        make_sale("gone", 3, units=1, brand_id="B"),
    )
    assert_same_rows(
        bridge_df.filter(bridge_df.sale_month > JAN).collect(),
        [
            ("A", next_jan, 139, 50, 30, -15, 7, -40, -11, 160),
            ("B", next_jan, 3, 0, 0, 0, 0, -3, 0, None),
        ],
    )


def test_bridge_reconciles_with_period_growth(spark, source):
    bridge_by_key = {
        row[:2]: row for row in QUERIES["net_revenue_bridge"](spark, source).collect()
    }
    for row in QUERIES["metrics_period_growth"](spark, source).collect():
        assert (
            bridge_by_key[row[:2]].prior_year_net,
            bridge_by_key[row[:2]].net_revenue,
        ) == (row.prior_year_net, row.net_revenue)
    assert all(
        (row.prior_year_net or 0) + sum(row[3:-1]) == (row.net_revenue or 0)
        for row in bridge_by_key.values()
    )


def test_rebate_timing_propagates_null_net_revenue(run):
    rows = (
        make_sale("s", 100),
        make_ledger_entry(GOVT, "s", 20, FEB),
        make_sale("t", None, MAR),
        make_ledger_entry(GOVT, "t", 20, MAR),
    )
    divergence_df = run("divergence_rebate_timing", *rows)
    assert collect_by_key(
        divergence_df, "month", "sale_month_net", "booking_month_net", "variance_pct"
    ) == {
        JAN: (80, 100, 25),
        FEB: (0, -20, None),
        MAR: (None, None, None),
    }


def test_grain_check_flags_multiple_sales_per_brand_country_month(run):
    violations_df = run(
        "check_cell_grain",
        make_sale("s", 10),
        make_sale("s", 10),
        make_sale("s", 11),
        make_sale(None, None),
        make_sale("t", 5, FEB),
    )
    assert violations_df.collect() == [("A", "XA", JAN, 4, 1, 3, 31)]


def test_only_exact_duplicates_count_as_overstatement(run):
    duplicate_rows = [make_ledger_entry(GOVT, "s", 10)] * 3 + [
        make_ledger_entry(GOVT, "t", 4)
    ]
    reused_id_rows = [
        make_ledger_entry(RETURNS, "s", 1),
        make_ledger_entry(RETURNS, "s", 2),
    ]
    duplicates_df = run(
        "check_repeated_entries",
        *duplicate_rows,
        *reused_id_rows,
        make_ledger_entry(ACCRUALS, "s", 10),
    )
    assert_same_rows(
        duplicates_df.collect(), [(GOVT, "e", 4, 2, 20), (RETURNS, "e", 2, 2, 0)]
    )


def test_reference_check_reports_first_violation_per_entry(run):
    columns_by_fault = {
        "no_sale_id": {"sale_id": None},
        "unknown_sale": {"sale_id": "S"},
        "wrong_cell": {"sale_id": "s", "country_id": "XB"},
        "before_sale": {"sale_id": "s"},
    }
    invalid_rows = [
        make_ledger_entry(RECEIPTS, amount=1, own_id=fault, **columns)
        for fault, columns in columns_by_fault.items()
    ]
    valid_rows = make_ledger_entry(GOVT, "s", 1, FEB), make_ledger_entry(
        GOVT, "s", 1, None
    )
    violations_df = run(
        "check_ledger_references",
        make_sale("s", 1, FEB),
        make_sale("s", 1, APR),
        *valid_rows,
        *invalid_rows,
    )
    assert collect_by_key(violations_df, "entry_id", "fault") == {
        fault: fault for fault in columns_by_fault
    }


def test_rebate_at_tolerance_boundary_passes(run):
    rows = [make_sale(sale_id, 1000) for sale_id in "st"]
    rows += [
        make_ledger_entry(GOVT, sale_id, amount, govt_rebate_pct_applied=0.1)
        for sale_id, amount in [("s", 108), ("t", 108.01)]
    ]
    rows += [
        make_ledger_entry(
            COMMERCIAL, sale_id, amount, commercial_rebate_pct_applied=0.2
        )
        for sale_id, amount in [("s", 175), ("t", 176)]
    ]
    assert collect_by_key(
        run("check_rebate_rates", *rows),
        "sale_id",
        "rebate_type",
        "expected_amount",
        "booked_amount",
    ) == {
        "t": ("govt", 100, Decimal("108.01")),
        "s": ("commercial", 200, 175),
    }


def test_market_coverage_check_reports_first_matching_cause(run):
    market = {"therapeutic_class": "K", "sub_class": "K1", "country_id": "XA"}
    rows = [
        ("raw_market_units", market | {"month": market_month, "total_units": units})
        for market_month, units in [(JAN, 10), (FEB, None)]
    ]
    rows += [
        make_sale("unknown_brand", 1, brand_id="Z"),
        make_sale("no_market", 1, MAR, 1),
        make_sale("zero_market", 1, FEB),
    ]
    rows += [
        make_sale("no_units", 1),
        make_sale("exceeds_market", 1, units=11),
        make_sale("whole market", 1, units=10),
    ]
    causes = collect_by_key(run("check_market_coverage", *rows), "sale_id", "cause")
    expected = "unknown_brand", "no_market", "zero_market", "no_units", "exceeds_market"
    assert causes == dict(zip(expected, expected))
