-- Three metrics by quarter under the example filter.
-- uses: fct_brand_revenue
SELECT brand_name, sub_class, date_trunc('quarter', sale_month)::DATE AS quarter_start,
       sum(gross_revenue) AS revenue_gross, sum(net_revenue) AS net_revenue,
       sum(free_sample_units)::BIGINT AS free_sample_units
FROM fct_brand_revenue
WHERE country_id IN ('XA', 'XB', 'XC') AND sale_month BETWEEN DATE '2024-11-01' AND DATE '2025-08-01'
GROUP BY ALL
