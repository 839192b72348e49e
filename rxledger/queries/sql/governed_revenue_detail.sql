-- The governed report's money, for all named brands.
-- uses: rpt_governed_revenue
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month, COLUMNS('revenue|_deduction$')
FROM rpt_governed_revenue
WHERE brand_name IS NOT NULL
