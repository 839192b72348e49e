-- The country ids with sales, described where listed.
SELECT DISTINCT country_id, country_name, currency, region
FROM raw_sales LEFT JOIN country_lookup USING (country_id)
