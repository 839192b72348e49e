-- The fact's three unit counts.
-- uses: fct_brand_revenue
SELECT sale_id, brand_id, country_id, sale_month, units_sold, free_sample_units, units_sellthrough
FROM fct_brand_revenue
