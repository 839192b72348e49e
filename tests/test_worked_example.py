"""Test the operators on four sales against hand-calculated results.

Brands A and B share sub-class K1, whose market is 400 branded and 600 generic units a month. The
rest of their class is 250 branded units. Brand Z is missing from the brand lookup table.
"""

from __future__ import annotations

import pytest

from rxledger import Ledgers
from rxledger.operators import reconciliation, timing
from rxledger.operators.divergence import compute_all_scenarios
from rxledger.operators.inventory import roll_forward_inventory
from rxledger.operators.metrics import query_metrics
from rxledger.operators.reports import build_governed_report
from rxledger.operators.revenue import build_revenue_fact, union_deduction_ledgers
from rxledger.sources.schemas import SCHEMAS
from tests.comparing import collect_by_key
from tests.samples import brand, country, month, write_tables

JAN, FEB, MAR, APR = map(month, (1, 2, 3, 4))
A1, A2 = ("a1", "A", "XA"), ("a2", "A", "XA")

ROWS = {
    "raw_sales": [
        (*A1, JAN, 100, 5, 1000),
        (*A2, FEB, 200, 0, 2000),
        ("b1", "B", "XA", JAN, 0, 10, 0),
        ("z1", "Z", "XA", JAN, 50, 0, 500),
    ],
    "raw_rebates_govt": [("g1", *A1, JAN, 180.5), ("g2", *A2, FEB, 360)],
    "raw_rebates_commercial": [("c1", *A1, JAN, 70.5)],
    "raw_chargebacks_accrual": [("e1", *A1, JAN, 30), ("e2", *A2, FEB, 60)],
    "raw_chargebacks_actual": [("p1", *A1, JAN, FEB, 33), ("p2", *A2, FEB, APR, 55)],
    "raw_distributor_sellthrough": [
        ("t1", *A1, JAN, 100, 90),
        ("t2", *A2, FEB, 200, 205),
    ],
    "raw_returns": [("r1", *A1, JAN, FEB, 2, 20), ("r2", *A1, JAN, MAR, 1, 10)],
    "raw_market_units": [
        ("m", "K", sub_class, is_branded, "XA", market_month, units)
        for market_month in (JAN, FEB)
        for sub_class, is_branded, units in [
            ("K1", True, 400),
            ("K1", False, 600),
            ("K2", True, 250),
        ]
    ],
    "finance_gl": [
        ("A", "XA", JAN, 1000, 700),
        ("A", "XA", FEB, 2000, 1500),
        ("B", "XA", JAN, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def ledgers(spark, tmp_path_factory):
    tables = {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in ROWS.items()
    }
    lookups = {
        "brand_lookup": [brand("A"), brand("B")],
        "country_lookup": [country("XA")],
    }
    return Ledgers.in_folder(
        spark, write_tables(tmp_path_factory.mktemp("example"), **tables, **lookups)
    )


def assert_per_sale_values(df, **expected):
    rows = df.orderBy("sale_id").collect()
    assert {column: [row[column] for row in rows] for column in expected} == expected


def test_revenue_fact(ledgers):
    assert_per_sale_values(
        build_revenue_fact(ledgers),
        total_deductions=[311, 420, 0, 0],
        net_revenue=[689, 1580, 0, 500],
        net_revenue_margin_pct=[68.9, 79, None, 100],
        units_sellthrough=[90, 205, 0, 50],
        return_units=[3, 0, 0, 0],
        sub_class_total_units=[1000, 1000, 1000, 0],
        market_share_pct_sub_class=[10, 20, 0, None],
        market_share_pct_branded_only=[25, 50, 0, None],
    )


def test_divergence(ledgers):
    assert_per_sale_values(
        compute_all_scenarios(ledgers),
        s1_variance_pct=[39.1, 26.6, None, 0],
        s2_accrual_basis=[719, 1580, 0, 500],
        s2_cash_basis=[749, 1607, 0, 500],
        s2_variance_pct=[4.2, 1.7, None, 0],
        s3_variance_pct=[10, 2.5, None, 0],
        s4_returns_on_return_month=[719, 1560, 0, 500],
        s4_variance_pct=[4.4, 1.3, None, 0],
        s5_market_share_branded_only=[15.38, 30.77, 0, None],
        s5_market_share_total_class=[8, 16, 0, None],
        s5_market_share_spread_pp=[7.4, 14.8, 0, 0],
    )


def test_report_rounds_each_amount_independently(ledgers):
    assert_per_sale_values(
        build_governed_report(build_revenue_fact(ledgers), ledgers.countries).filter(
            "sale_id = 'a1'"
        ),
        govt_rebate_deduction=[181],
        commercial_rebate_deduction=[71],
        chargeback_deduction=[30],
        returns_deduction=[30],
        total_deductions=[311],
    )


def test_reconciliation(ledgers):
    fact_df = build_revenue_fact(ledgers)
    assert collect_by_key(
        reconciliation.find_breaks(fact_df, ledgers.gl), "sale_month", "variance_pct"
    ) == {FEB: 80 / 1500}
    assert reconciliation.find_breaks(fact_df, ledgers.gl, tolerance=0.015).count() == 2
    exceptions_df = reconciliation.find_exceptions(fact_df, ledgers.gl)
    assert collect_by_key(exceptions_df, "brand_id", "status") == {
        "A": "break",
        "Z": "missing_in_gl",
    }


def test_market_denominator_counts_shared_market_once_per_sale(ledgers):
    totals_df = query_metrics(
        build_revenue_fact(ledgers), ["market_denominator_units"], ["sale_month"]
    )
    assert collect_by_key(totals_df, "period_start", "market_denominator_units") == {
        JAN: 2000,
        FEB: 1000,
    }


def test_chargeback_true_up_and_inventory_roll_forward(ledgers):
    true_up_df = timing.compute_chargeback_true_up(ledgers.accruals, ledgers.receipts)
    assert collect_by_key(true_up_df, "sale_id", "variance_vs_accrual") == {
        "a1": 3,
        "a2": -5,
    }
    assert collect_by_key(
        roll_forward_inventory(ledgers.sellthrough), "month", "closing_units"
    ) == {JAN: 10, FEB: 5}


def test_returns_restate_january_twice(ledgers):
    restatements_df = timing.find_restatements(
        ledgers.sales, union_deduction_ledgers(ledgers)
    )
    assert collect_by_key(
        restatements_df, "restated_in", "net_before", "net_after"
    ) == {FEB: (719, 699), MAR: (699, 689)}
