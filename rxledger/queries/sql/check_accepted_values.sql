-- The brand and country ids that their lookups lack.
SELECT column_name, value_field, count(*) AS n_records
FROM (
    SELECT 'brand_id', brand_id FROM raw_sales ANTI JOIN brand_lookup USING (brand_id)
    UNION ALL SELECT 'country_id', country_id FROM raw_sales ANTI JOIN country_lookup USING (country_id)
) AS unlisted (column_name, value_field)
WHERE value_field IS NOT NULL
GROUP BY ALL
