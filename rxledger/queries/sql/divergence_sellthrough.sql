-- The report's columns on which units count.
-- uses: rpt_metric_divergence
SELECT sale_id, brand_id, country_id, sale_month, COLUMNS('^s3_') FROM rpt_metric_divergence
