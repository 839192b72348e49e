-- The brand ids with sales, described where listed.
SELECT DISTINCT brand_id, brand_name, therapeutic_class, sub_class, molecule
FROM raw_sales LEFT JOIN brand_lookup USING (brand_id)
