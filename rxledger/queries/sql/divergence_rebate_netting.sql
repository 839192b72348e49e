-- The report's columns on which deductions are netted.
-- uses: rpt_metric_divergence
SELECT sale_id, brand_id, country_id, sale_month, COLUMNS('^s1_') FROM rpt_metric_divergence
