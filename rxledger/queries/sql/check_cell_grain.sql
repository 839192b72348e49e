-- The fully named cells with several sales.
SELECT brand_id, country_id, sale_month, count(*) AS sale_rows, count(DISTINCT sale_id) AS sale_ids,
       count(DISTINCT sale) AS distinct_rows, sum(gross_revenue) AS gross_revenue
FROM raw_sales AS sale
WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND sale_month IS NOT NULL
GROUP BY ALL
HAVING sale_rows > 1
