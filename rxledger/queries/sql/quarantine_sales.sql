-- Each sale with the first reason to set it aside.
SELECT *,
       CASE WHEN sale_id IS NULL OR brand_id IS NULL OR country_id IS NULL OR sale_month IS NULL
                 OR paid_units_shipped IS NULL OR gross_revenue IS NULL THEN 'null_value'
            WHEN brand_id NOT IN (SELECT brand_id FROM brand_lookup) THEN 'unknown_brand'
            WHEN country_id NOT IN (SELECT country_id FROM country_lookup) THEN 'unknown_country'
            WHEN count(*) OVER (PARTITION BY sale_id) > 1 THEN 'repeated_id'
       END AS reason
FROM raw_sales
