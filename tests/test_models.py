"""Tests for the statistical models, using brute-force references for exact results and holdout months otherwise."""

from __future__ import annotations

import math
import random
from itertools import count, groupby

import numpy as np
import pytest

from rxledger import Ledgers
from rxledger.models.demand import forecast_demand
from rxledger.models.margin_effects import fit_margins
from rxledger.models.rebate_outliers import clip_govt_rebates
from rxledger.models.sale_outcomes import predict_chargebacks, predict_returns
from rxledger.models.segments import RATE_COLUMNS, deduction_profiles, segment_brands
from rxledger.operators.revenue import compute_gross_to_net
from rxledger.queries import estimates
from rxledger.queries.estimates import LAST_HALF_YEAR_START, LAST_QUARTER_START
from rxledger.queries.sql import load_sql_statements
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    database,
)
from tests.samples import brand, country, month

REFERENCE_SQL = load_sql_statements()


def reference_sigma_clip(rows):
    """Sigma-clip ``(sale_id, brand_id, ..., rate)`` rows per brand and return each outlier with its iteration."""
    outliers = []
    for _, sales in groupby(sorted(rows, key=lambda row: row[1]), lambda row: row[1]):
        remaining = list(sales)
        for iteration in count(1):
            rates = np.array([row[-1] for row in remaining])
            outlier_mask = np.abs(rates - rates.mean()) > 3 * rates.std() + 1e-9
            if not outlier_mask.any():
                break
            outliers += [
                (*row, iteration)
                for row, is_outlier in zip(remaining, outlier_mask)
                if is_outlier
            ]
            remaining = [
                row
                for row, is_outlier in zip(remaining, outlier_mask)
                if not is_outlier
            ]
    return outliers


def test_rebate_outliers_match_brute_force(spark, source):
    rates = database(source).sql(REFERENCE_SQL["govt_rebate_rates"])
    assert_same_rows(
        estimates.clip_rebate_outliers(spark, source).collect(),
        reference_sigma_clip(rates.fetchall()),
    )


def test_masked_outliers_are_clipped_iteratively(ledgers_of):
    rng = random.Random(3)
    amounts = {
        "large": [rng.randrange(190, 210) for _ in range(300)]
        + [1, 400, 3_000, -80_000, 9_000_000],
        "flat": [100] * 200,
        "small": [rng.randrange(190, 210) for _ in range(30)] + [900, 70_000],
    }
    rows = [
        (f"{brand_id}{n}", brand_id, None, None, value)
        for brand_id in amounts
        for n, value in enumerate(amounts[brand_id])
    ]
    ledgers = ledgers_of(
        raw_sales=[
            {"sale_id": row[0], "brand_id": row[1], "gross_revenue": 1000}
            for row in rows
        ],
        raw_rebates_govt=[
            {"rebate_id": "g", "sale_id": row[0], "govt_rebate_amount": row[-1]}
            for row in rows
        ],
    )
    expected = reference_sigma_clip([(*row[:-1], row[-1] / 1000) for row in rows])
    assert max(row[-1] for row in expected) == 4
    assert_same_rows(
        clip_govt_rebates(compute_gross_to_net(ledgers)).collect(), expected
    )


def assert_least_squares_fit(fitted_df):
    pairs = fitted_df.collect()
    if pairs:
        effects = sorted(
            {(col_index, pair[col_index]) for pair in pairs for col_index in (0, 1)}
        )
        design_matrix = np.array(
            [
                [pair[col_index] == level for col_index, level in effects]
                for pair in pairs
            ],
            float,
        )
        margins = np.array([pair.margin_pct for pair in pairs])
        weights = np.sqrt([pair.sale_rows for pair in pairs])
        expected = (
            design_matrix
            @ np.linalg.lstsq(design_matrix * weights[:, None], margins * weights)[0]
        )
        assert [pair.expected_margin_pct for pair in pairs] == pytest.approx(
            expected, abs=1e-11 * np.abs(margins).max()
        )


def test_margin_effects_match_dense_least_squares(spark, source):
    fitted_df = estimates.margin_brand_country_effects(spark, source)
    assert_matches_sql(
        fitted_df.drop("expected_margin_pct"),
        REFERENCE_SQL["listed_pair_margins"],
        source,
    )
    assert_least_squares_fit(fitted_df)


def test_margin_effects_with_disconnected_brand_country_groups(ledgers_of):
    brand_country_pairs = [
        "AP",
        "AQ",
        "AQ",
        "BP",
        "BQ",
        "CR",
        "CS",
        "DR",
        "DS",
        "DS",
        "ET",
    ]
    sales = [
        {
            "sale_id": str(n),
            "brand_id": brand_id,
            "country_id": country_id,
            "gross_revenue": 100,
        }
        for n, (brand_id, country_id) in enumerate(brand_country_pairs)
    ]
    ledgers = ledgers_of(
        raw_sales=sales,
        raw_returns=[
            {"return_id": "r", "sale_id": str(n), "return_value": n * n % 37}
            for n in range(len(brand_country_pairs))
        ],
        brand_lookup=map(brand, "ABCDE"),
        country_lookup=map(country, "PQRSTU"),
    )
    assert_least_squares_fit(
        fit_margins(compute_gross_to_net(ledgers), ledgers.brands, ledgers.countries)
    )


def test_margin_effects_with_over_a_thousand_countries(ledgers_of):
    brand_country_pairs = [
        (brand_id, f"C{n}")
        for n in range(1001)
        for brand_id in ("AB" if n < 20 else "A")
    ]
    ledgers = ledgers_of(
        raw_sales=[
            {"sale_id": str(n), "brand_id": b, "country_id": c, "gross_revenue": 100}
            for n, (b, c) in enumerate(brand_country_pairs)
        ],
        raw_returns=[
            {"return_id": "r", "sale_id": str(n), "return_value": n * n % 37}
            for n in range(len(brand_country_pairs))
        ],
        brand_lookup=map(brand, "AB"),
        country_lookup=[country(f"C{n}") for n in range(1200)],
    )
    fitted_df = fit_margins(
        compute_gross_to_net(ledgers), ledgers.brands, ledgers.countries
    )
    assert fitted_df.count() == len(brand_country_pairs)
    assert_least_squares_fit(fitted_df)


def test_every_brand_in_lookup_has_profile_and_segment(spark, source):
    segmented_df = estimates.cluster_deduction_profiles(spark, source)
    assert_matches_sql(
        segmented_df.drop("segment"), REFERENCE_SQL["deduction_profiles"], source
    )
    assert {row.segment for row in segmented_df.collect()} <= {0, 1, 2, 3}


def test_segments_are_compact_and_deterministic(spark, realistic):
    ledgers = Ledgers.in_folder(spark, realistic)
    profiles_df = deduction_profiles(compute_gross_to_net(ledgers), ledgers.brands)
    brands_pdf = segment_brands(profiles_df).toPandas()
    rates = brands_pdf[list(RATE_COLUMNS)]
    within_cluster_sse = (
        ((rates - rates.groupby(brands_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert brands_pdf.segment.nunique() == 4
    assert within_cluster_sse <= 0.4 * ((rates - rates.mean()) ** 2).to_numpy().sum()
    repartitioned_segments = collect_by_key(
        segment_brands(profiles_df.repartition(5)), "brand_id", "segment"
    )
    assert repartitioned_segments == dict(zip(brands_pdf.brand_id, brands_pdf.segment))


@pytest.mark.parametrize(
    ("govt_rate", "sizes"),
    [
        ("id % 2 + 0.1", [30, 30]),
        (
            "CASE id WHEN 0 THEN 1e12 WHEN 1 THEN 1e6 ELSE id % 2 + id / 1e4 END",
            [29, 29, 1, 1],
        ),
    ],
)
def test_segmentation_handles_duplicate_and_outlier_profiles(spark, govt_rate, sizes):
    constant_rate_exprs = [f"0.1D AS {rate}" for rate in RATE_COLUMNS[1:]]
    profiles_df = spark.range(60).selectExpr(
        "string(id) AS brand_id",
        f"double({govt_rate}) AS govt_rate",
        *constant_rate_exprs,
    )
    assert collect_by_key(
        segment_brands(profiles_df).groupBy("segment").count(), "segment", "count"
    ) == dict(enumerate(sizes))


def test_series_with_enough_history_get_three_valid_forecasts(spark, source):
    forecasts_df = estimates.forecast_sellthrough(spark, source)
    assert_matches_sql(
        forecasts_df.drop("forecast_units"), REFERENCE_SQL["forecast_baselines"], source
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecasts_df.collect())


def test_forecast_beats_mean_baseline_without_data_leakage(spark, realistic):
    sellthrough_df = Ledgers.in_folder(spark, realistic).sellthrough
    forecasts_df = forecast_demand(sellthrough_df, LAST_QUARTER_START)
    mape_exprs = [
        f"avg(abs({column} / actual_units - 1))"
        for column in ("forecast_units", "baseline_units")
    ]
    forecast_mape, baseline_mape = (
        forecasts_df.where("actual_units > 0").selectExpr(*mape_exprs).first()
    )
    assert forecast_mape <= 0.6 * baseline_mape
    train_only_df = forecast_demand(
        sellthrough_df.where(sellthrough_df.month < LAST_QUARTER_START).repartition(5),
        LAST_QUARTER_START,
    )
    assert sorted(train_only_df.drop("actual_units").collect()) == sorted(
        forecasts_df.drop("actual_units").collect()
    )


def test_forecast_handles_edge_case_series(ledgers_of):
    def seasonal_units(month_number):
        return round(
            10_000
            * math.exp(0.01 * month_number + 0.3 * math.sin(month_number * math.pi / 6))
        )

    series_fns = {
        "seasonal": seasonal_units,
        "idle": lambda n: 0,
        "credits": lambda n: -5,
        "gappy": lambda n: n % 2 or None,
    }
    rows = [
        {
            "brand_id": brand_id,
            "country_id": country_id,
            "month": month(month_number),
            "units_sold_to_pharmacy": series_fn(month_number),
        }
        for brand_id, series_fn in series_fns.items()
        for country_id in ("XA", "XB", "XC", None)
        for month_number in range(1, 22)
    ]
    forecasts_df = forecast_demand(
        ledgers_of(raw_distributor_sellthrough=rows).sellthrough, month(22)
    )
    december_forecasts = collect_by_key(
        forecasts_df.where("country_id = 'XA' AND month = '2025-12-01'"),
        "brand_id",
        "forecast_units",
    )
    assert december_forecasts == {
        "seasonal": pytest.approx(seasonal_units(24), rel=0.02),
        "idle": 0,
        "credits": 0,
    }


def test_every_new_sale_gets_a_finite_chargeback(spark, source):
    predictions_df = estimates.learn_chargeback_accrual(spark, source)
    assert_matches_sql(
        predictions_df.drop("predicted_chargeback"),
        REFERENCE_SQL["new_sale_chargebacks"],
        source,
    )
    assert all(
        math.isfinite(row.predicted_chargeback) for row in predictions_df.collect()
    )


def test_every_new_sale_gets_a_return_probability(spark, source):
    scored_df = estimates.predict_return_risk(spark, source)
    assert_matches_sql(
        scored_df.drop("return_probability"), REFERENCE_SQL["new_sale_returns"], source
    )
    assert all(0 <= row.return_probability <= 1 for row in scored_df.collect())


def drop_outcomes_of_new_sales(ledgers, table_name):
    new_sales_df = ledgers.sales.where(ledgers.sales.sale_month >= LAST_HALF_YEAR_START)
    outcomes_df = ledgers[table_name].join(new_sales_df, "sale_id", "left_anti")
    return ledgers.replacing(
        raw_sales=ledgers.sales.repartition(5), **{table_name: outcomes_df}
    )


def test_chargeback_model_beats_accrual_without_label_leakage(spark, realistic):
    ledgers = Ledgers.in_folder(spark, realistic)
    predictions_df = predict_chargebacks(ledgers, LAST_HALF_YEAR_START)
    estimate_exprs = ("predicted_chargeback", "double(chargeback_accrued)")
    error_exprs = [
        f"avg(abs({estimate} - actual_chargeback) / gross_revenue)"
        for estimate in estimate_exprs
    ]
    model_error, accrual_error = predictions_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.5 * accrual_error
    unlabeled_df = predict_chargebacks(
        drop_outcomes_of_new_sales(ledgers, "raw_chargebacks_actual"),
        LAST_HALF_YEAR_START,
    )
    assert collect_by_key(
        unlabeled_df, "sale_id", "predicted_chargeback"
    ) == collect_by_key(predictions_df, "sale_id", "predicted_chargeback")


def test_chargeback_model_follows_accrual_only_when_predictive(ledgers_of):
    sales = [
        {
            "sale_id": f"{brand_id}{n}",
            "brand_id": brand_id,
            "sale_month": month(n // 2),
            "gross_revenue": 100,
            "booked": accrued,
        }
        for brand_id in ("telling", "noisy")
        for n, accrued in enumerate([2, 8] * 20)
    ]

    def get_actual_chargeback(sale):
        return sale["booked"] if sale["brand_id"] == "telling" else 5

    ledgers = ledgers_of(
        raw_sales=sales,
        raw_chargebacks_accrual=[
            {**sale, "accrual_id": "e", "chargeback_accrued": sale["booked"]}
            for sale in sales
        ],
        raw_chargebacks_actual=[
            {
                **sale,
                "receipt_id": "r",
                "chargeback_actual": get_actual_chargeback(sale),
            }
            for sale in sales
        ],
    )
    predictions = collect_by_key(
        predict_chargebacks(ledgers, LAST_HALF_YEAR_START),
        "sale_id",
        "predicted_chargeback",
    )
    assert predictions == pytest.approx(
        {"telling38": 2, "telling39": 8, "noisy38": 5, "noisy39": 5}, abs=0.05
    )


def test_return_risk_ranks_sales_without_label_leakage(spark, realistic):
    ledgers = Ledgers.in_folder(spark, realistic)
    scored_pdf = predict_returns(ledgers, LAST_HALF_YEAR_START).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.return_probability[scored_pdf.returned == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.7
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.returned.mean(), abs=0.05
    )
    unlabeled_df = predict_returns(
        drop_outcomes_of_new_sales(ledgers, "raw_returns"), LAST_HALF_YEAR_START
    )
    assert collect_by_key(unlabeled_df, "sale_id", "return_probability") == dict(
        zip(scored_pdf.sale_id, scored_pdf.return_probability)
    )


def test_sales_are_scored_without_training_data(ledgers_of):
    ledgers = ledgers_of(
        raw_sales=[
            {"sale_id": sale_id, "sale_month": month(20), "gross_revenue": 100}
            for sale_id in ("accrued", "bare")
        ],
        raw_chargebacks_accrual=[
            {"accrual_id": "e", "sale_id": "accrued", "chargeback_accrued": 3}
        ],
    )
    predictions_df = predict_chargebacks(ledgers, LAST_HALF_YEAR_START)
    assert collect_by_key(predictions_df, "sale_id", "predicted_chargeback") == {
        "accrued": 3,
        "bare": 0,
    }
    scored_df = predict_returns(ledgers, LAST_HALF_YEAR_START)
    assert collect_by_key(scored_df, "sale_id", "return_probability") == {
        "accrued": 0.5,
        "bare": 0.5,
    }
