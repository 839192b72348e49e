-- The names of the brands with sales.
SELECT DISTINCT brand_name FROM raw_sales LEFT JOIN brand_lookup USING (brand_id) ORDER BY brand_name NULLS LAST
