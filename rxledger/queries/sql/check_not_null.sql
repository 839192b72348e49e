-- Each fact row once per required column that it lacks.
-- uses: fct_brand_revenue
SELECT column_name, sale_id, brand_id, country_id, sale_month
FROM (
    SELECT *,
           unnest(['sale_id', 'brand_id', 'country_id', 'sale_month', 'gross_revenue', 'net_revenue', 'units_sold',
                   'market_share_pct_sub_class']) AS column_name,
           unnest([sale_id IS NULL, brand_id IS NULL, country_id IS NULL, sale_month IS NULL, gross_revenue IS NULL,
                   net_revenue IS NULL, units_sold IS NULL, market_share_pct_sub_class IS NULL]) AS is_missing
    FROM fct_brand_revenue
)
WHERE is_missing
