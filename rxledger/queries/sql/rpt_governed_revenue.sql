-- The fact with countries described. Casting to whole units rounds halves away from zero.
-- uses: fct_brand_revenue
SELECT sale_id, brand_id, brand_name, therapeutic_class, sub_class, country_id, country_name, region, sale_month,
       gross_revenue::DECIMAL(38, 0) AS gross_revenue,
       govt_rebate_amount::DECIMAL(38, 0) AS govt_rebate_deduction,
       commercial_rebate_amount::DECIMAL(38, 0) AS commercial_rebate_deduction,
       chargeback_accrued::DECIMAL(38, 0) AS chargeback_deduction,
       returns_on_booking_month::DECIMAL(38, 0) AS returns_deduction,
       total_deductions::DECIMAL(38, 0) AS total_deductions,
       net_revenue::DECIMAL(38, 0) AS net_revenue,
       round((net_revenue_margin_pct * 100)::HUGEINT, -1) / 100 AS net_revenue_margin_pct,
       units_sold AS units_sold_ship_in, free_sample_units, units_sellthrough AS units_sold_sellthrough, return_units,
       sub_class_total_units AS market_denominator_units,
       market_share_pct_sub_class AS market_share_pct, market_share_pct_branded_only
FROM fct_brand_revenue LEFT JOIN country_lookup USING (country_id)
