-- Units shipped and sold on, for all named brands.
-- uses: rpt_metric_divergence
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month,
       s3_ship_in_units AS ship_in_units, sellthrough_units, governed_units_sold, s3_variance_pct AS variance_pct
FROM rpt_metric_divergence
WHERE brand_name IS NOT NULL
