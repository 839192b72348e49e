-- The fact's margin.
-- uses: fct_brand_revenue
SELECT sale_id, brand_id, country_id, sale_month, gross_revenue, net_revenue, net_revenue_margin_pct
FROM fct_brand_revenue
