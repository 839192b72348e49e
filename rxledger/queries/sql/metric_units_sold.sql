-- Paid units per brand and month.
SELECT brand_id, sale_month AS period_start, sum(paid_units_shipped)::BIGINT AS units_sold FROM raw_sales GROUP BY ALL
