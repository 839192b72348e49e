-- Every day from the first to the last month with a sale.
SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS date_day
FROM (
    SELECT coalesce(min(sale_month), DATE '2024-01-01') AS first_day,
           coalesce(last_day(max(sale_month)), DATE '2025-12-31') AS last_day
    FROM raw_sales
)
