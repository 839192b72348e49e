-- The report's columns on when returns count.
-- uses: rpt_metric_divergence
SELECT sale_id, brand_id, country_id, sale_month, COLUMNS('^s4_') FROM rpt_metric_divergence
