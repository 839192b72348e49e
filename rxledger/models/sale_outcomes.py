"""Predict a sale's later deductions at the time of sale: its chargebacks and its probability of return.

Both models train on sales before a cutoff month and score sales from that month onwards.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from rxledger.functions.exact import cast_money, cast_money_or_zero, deterministic_sum
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import join_totals, lookup_join
from rxledger.functions.periods import date_literal
from rxledger.functions.scratch import checkpoint, materialise
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS

# Number of historical sales at which the observed rate and the prior get equal weight.
COUNTRY_CLAIMS_CREDIBILITY = 5
BRAND_CLAIMS_CREDIBILITY = 0.5
BRAND_RETURNS_CREDIBILITY = 6
# Sum of squared deviations of a brand's accrual rates (in squared percentage points) at which its slope is shrunk by half.
ACCRUAL_SIGNAL_CREDIBILITY = 2

# Features of the return model. Each is clamped and rounded to limit the number of distinct combinations.
RETURN_FEATURES = {
    "brand_log_odds": "rint(greatest(least(ln(brand_risk / (1 - brand_risk)), 5), -5) * 20) / 20",
    "unsold_share": "rint(greatest(least(coalesce(1 - try_divide(sold_on, paid_units), 0), 0.6), -0.6) * 50) / 50",
    "at_quarter_end": "double(month(sale_month) IN (3, 6, 9, 12))",
}


def predict_chargebacks(ledgers: Ledgers, cutoff: date) -> DataFrame:
    """Estimate each new sale's final chargebacks as gross revenue times a brand rate and a country factor.

    The rate is adjusted for the sale's own accrual, using the brand's historical slope of claims against
    accruals. The factor shrinks towards 1 for countries with little history. For brands with little or no
    history, the estimate shrinks towards the booked accrual, falling back to the brand or country average.
    """
    sales = _get_unique_sales_with_totals(
        ledgers,
        ledgers.accruals.select("sale_id", "chargeback_accrued"),
        ledgers.receipts.select("sale_id", "chargeback_actual"),
    )
    sales = materialise(
        select_columns(
            sales,
            "sale_id",
            *BRAND_COUNTRY_KEYS,
            "gross_revenue",
            chargeback_accrued=cast_money_or_zero("chargeback_accrued"),
            actual_chargeback=cast_money("chargeback_actual"),
            is_past=f"sale_month < {date_literal(cutoff)}",
            booked_pct=f"IF(chargeback_accrued > 0, {_percent_of_gross('chargeback_accrued')}, NULL)",
        )
    )
    settled_sales = filter_not_null(sales.filter("is_past"), "actual_chargeback")
    settled_sales = with_columns(
        settled_sales, claimed_pct=_percent_of_gross("actual_chargeback")
    )
    country_rates = materialise(_compute_country_claim_rates(settled_sales))
    brand_rates = _compute_brand_claim_rates(
        lookup_join(settled_sales, country_rates, ["country_id"])
    )

    scored = with_columns(
        lookup_join(
            lookup_join(sales.filter("NOT is_past"), country_rates, ["country_id"]),
            brand_rates,
            ["brand_id"],
        ),
        learned="greatest(brand_pct + coalesce(slope * (booked_pct - usual_booking), 0), 0) * coalesce(factor, 1)",
        assumed="coalesce(booked_pct, brand_pct, country_pct, 0)",
        predicted_chargeback="double(gross_revenue) * (assumed + coalesce(credibility * (learned - assumed), 0)) / 100",
    )
    return scored.select(
        "sale_id",
        "gross_revenue",
        "chargeback_accrued",
        "actual_chargeback",
        "predicted_chargeback",
    )


def predict_returns(ledgers: Ledgers, cutoff: date) -> DataFrame:
    """Predict each new sale's return probability with logistic regression.

    The features are the brand's historical return rate, the share of the shipment that distributors did not
    sell through, and whether it shipped at quarter end, when channel stuffing is most likely.
    """
    sales = _get_unique_sales_with_totals(
        ledgers,
        select_columns(ledgers.returns, "sale_id", return_rows="1"),
        select_columns(
            ledgers.sellthrough, "sale_id", sold_on="units_sold_to_pharmacy"
        ),
    )
    sales = materialise(
        select_columns(
            sales,
            "sale_id",
            "brand_id",
            "sale_month",
            "sold_on",
            paid_units="paid_units_shipped",
            returned="return_rows IS NOT NULL",
            is_past=f"sale_month < {date_literal(cutoff)}",
        )
    )
    past_sales = sales.filter("is_past")
    (base_return_rate,) = past_sales.selectExpr(
        "(count_if(returned) + 1) / (count(*) + 2)"
    ).first()
    brand_history = aggregate_by(
        past_sales,
        ["brand_id"],
        past_sales="count(*)",
        past_returns="count_if(returned)",
    )
    # Leave-one-out encoding: exclude each training sale from its own brand's rate to avoid target leakage.
    features = with_columns(
        lookup_join(sales, brand_history, ["brand_id"]),
        brand_risk=(
            f"(coalesce(past_returns - int(is_past AND returned), 0) + {base_return_rate * BRAND_RETURNS_CREDIBILITY}D)"
            f" / (coalesce(past_sales - int(is_past), 0) + {BRAND_RETURNS_CREDIBILITY})"
        ),
        **RETURN_FEATURES,
    )
    probability_expr = f"1 / (1 + exp(-({_fit_log_odds(features.filter('is_past'))})))"
    return select_columns(
        features.filter("NOT is_past"),
        "sale_id",
        "returned",
        return_probability=probability_expr,
    )


def _get_unique_sales_with_totals(ledgers: Ledgers, *entries: DataFrame) -> DataFrame:
    """Return sales with a unique id, a sale month and positive gross revenue, joined to the totals of ``entries``."""
    sale_ids = select_columns(ledgers.sales, "sale_id", id_rows="1")
    invoiced_sales = filter_not_null(ledgers.sales, "sale_id", "sale_month").filter(
        "gross_revenue > 0"
    )
    return join_totals(invoiced_sales, ["sale_id"], sale_ids, *entries).filter(
        "id_rows = 1"
    )


def _percent_of_gross(amount: str) -> str:
    return f"greatest(least(double({amount}) * 100 / double(gross_revenue), 100), 0)"


def _compute_country_claim_rates(settled_sales: DataFrame) -> DataFrame:
    """Compute each country's average claim rate and its ``factor`` relative to the rates of the brands sold there."""
    brand_country_totals = aggregate_by(
        settled_sales,
        BRAND_COUNTRY_KEYS,
        sales="count(*)",
        claimed=deterministic_sum("claimed_pct"),
    )
    avg_rate_expr = f"{deterministic_sum('claimed')} / sum(sales)"
    excess_expr = f"coalesce(try_divide({deterministic_sum('claimed')}, {deterministic_sum('sales * brand_pct')}) - 1, 0)"
    return aggregate_by(
        lookup_join(
            brand_country_totals,
            aggregate_by(brand_country_totals, ["brand_id"], brand_pct=avg_rate_expr),
            ["brand_id"],
            "inner",
        ),
        ["country_id"],
        country_pct=avg_rate_expr,
        factor=f"1 + {excess_expr} * sum(sales) / (sum(sales) + {COUNTRY_CLAIMS_CREDIBILITY})",
    )


def _compute_brand_claim_rates(settled_sales: DataFrame) -> DataFrame:
    """Compute each brand's country-adjusted claim rate and its regression ``slope`` against the booked accrual rate."""
    sums = aggregate_by(
        with_columns(settled_sales, claimed_pct="claimed_pct / coalesce(factor, 1)"),
        ["brand_id"],
        brand_pct=f"{deterministic_sum('claimed_pct')} / count(*)",
        credibility=f"count(*) / (count(*) + {BRAND_CLAIMS_CREDIBILITY}D)",
        bookings="count(booked_pct)",
        booked=deterministic_sum("booked_pct"),
        claimed=deterministic_sum("IF(booked_pct IS NULL, NULL, claimed_pct)"),
        squares=deterministic_sum("booked_pct * booked_pct"),
        products=deterministic_sum("booked_pct * claimed_pct"),
    )
    denominator_expr = (
        f"greatest(squares - usual_booking * booked, 0) + {ACCRUAL_SIGNAL_CREDIBILITY}"
    )
    slope_expr = f"(products - usual_booking * claimed) / ({denominator_expr})"
    return with_columns(
        sums, usual_booking="try_divide(booked, bookings)", slope=slope_expr
    )


def _fit_log_odds(past_sales: DataFrame) -> str:
    """Fit the return model on all past sales and return its log-odds as a SQL expression.

    Sales with identical features and label are aggregated into one weighted row. There are at most 50,000
    such rows, so solver iterations cost the same at any scale. Sorting the rows makes the fit deterministic.
    """
    features_expr = f"array({', '.join(RETURN_FEATURES)})"
    weighted_rows = aggregate_by(
        select_columns(past_sales, inputs=features_expr, label="double(returned)"),
        ["inputs", "label"],
        weight="count(*)",
    )
    # Add one all-zero pseudo-observation per class so the fit is defined even if a class is missing from the history.
    zero_features_expr = f"array_repeat(0D, {len(RETURN_FEATURES)})"
    prior_rows = select_columns(
        past_sales.sparkSession.range(2, numPartitions=1),
        inputs=zero_features_expr,
        label="double(id)",
        weight="1L",
    )
    sorted_rows = (
        union_by_name([weighted_rows, prior_rows])
        .repartition(1)
        .sortWithinPartitions("inputs", "label", "weight")
    )
    training_data = checkpoint(
        sorted_rows.withColumn("features", array_to_vector("inputs"))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(training_data)
    terms = [
        f"{coefficient}D * {name}"
        for name, coefficient in zip(
            RETURN_FEATURES, model.coefficients.toArray().tolist()
        )
    ]
    return " + ".join([f"{model.intercept}D", *terms])
