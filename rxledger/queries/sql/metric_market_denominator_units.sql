-- Sub-class market units per brand and month, once for each sale.
-- uses: fct_brand_revenue
SELECT brand_id, sale_month AS period_start, sum(sub_class_total_units)::BIGINT AS market_denominator_units
FROM fct_brand_revenue
GROUP BY ALL
