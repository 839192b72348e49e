-- The sale ids on several rows.
SELECT sale_id, count(*) AS n_records FROM raw_sales GROUP BY sale_id HAVING count(sale_id) > 1
