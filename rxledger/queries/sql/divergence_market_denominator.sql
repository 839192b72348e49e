-- The report's columns on what counts as the market.
-- uses: rpt_metric_divergence
SELECT sale_id, brand_id, country_id, sale_month, COLUMNS('^s5_') FROM rpt_metric_divergence
