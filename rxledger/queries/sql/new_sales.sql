-- The sales that the outcome models score: invoiced, from the second half of 2025 on, with an id of their own.
-- uses: fct_brand_revenue
SELECT *
FROM fct_brand_revenue AS sale
WHERE gross_revenue > 0 AND sale_month >= DATE '2025-07-01'
  AND (SELECT count(*) FROM raw_sales WHERE sale_id = sale.sale_id) = 1
