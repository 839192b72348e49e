-- The seven summed metrics by class and country at each grain.
-- uses: fct_brand_revenue
SELECT grain, date_trunc(grain, sale_month)::DATE AS period_start, therapeutic_class, country_id,
       sum(gross_revenue) AS revenue_gross,
       sum(net_revenue) AS net_revenue,
       sum(total_deductions) AS total_deductions,
       sum(units_sold)::BIGINT AS units_sold,
       sum(sub_class_total_units)::BIGINT AS market_denominator_units,
       sum(return_units)::BIGINT AS return_units,
       sum(free_sample_units)::BIGINT AS free_sample_units
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fct_brand_revenue)
GROUP BY ALL
