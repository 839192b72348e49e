-- The fact's markets and shares.
-- uses: fct_brand_revenue
SELECT sale_id, brand_id, country_id, sale_month, units_sold, COLUMNS('_total_units$|^market_share_')
FROM fct_brand_revenue
