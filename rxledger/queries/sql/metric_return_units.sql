-- Returned units per brand and month of sale.
-- uses: fct_brand_revenue
SELECT brand_id, sale_month AS period_start, sum(return_units)::BIGINT AS return_units
FROM fct_brand_revenue
GROUP BY ALL
