-- Gross revenue per brand and month.
SELECT brand_id, sale_month AS period_start, sum(gross_revenue) AS revenue_gross FROM raw_sales GROUP BY ALL
