-- The governed share, for all named brands.
-- uses: fct_brand_revenue
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month, units_sold,
       sub_class_total_units AS market_denominator_units, market_share_pct_sub_class AS market_share_pct
FROM fct_brand_revenue
WHERE brand_name IS NOT NULL
