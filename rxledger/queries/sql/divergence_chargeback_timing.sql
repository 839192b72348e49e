-- The report's columns on when chargebacks count.
-- uses: rpt_metric_divergence
SELECT sale_id, brand_id, country_id, sale_month, COLUMNS('^s2_') FROM rpt_metric_divergence
