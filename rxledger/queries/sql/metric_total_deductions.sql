-- Deductions per brand and month.
-- uses: fct_brand_revenue
SELECT brand_id, sale_month AS period_start, sum(total_deductions) AS total_deductions
FROM fct_brand_revenue
GROUP BY ALL
