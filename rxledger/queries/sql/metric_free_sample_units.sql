-- Free samples per brand and month.
SELECT brand_id, sale_month AS period_start, sum(free_sample_units_shipped)::BIGINT AS free_sample_units
FROM raw_sales
GROUP BY ALL
