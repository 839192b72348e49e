-- Net revenue under both datings of returns in whole units, for all named brands.
-- uses: rpt_metric_divergence
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month,
       s4_returns_on_booking_month::DECIMAL(38, 0) AS booking_month_net,
       s4_returns_on_return_month::DECIMAL(38, 0) AS return_month_net,
       governed_net_revenue::DECIMAL(38, 0) AS governed_net_revenue,
       s4_variance_pct AS variance_pct
FROM rpt_metric_divergence
WHERE brand_name IS NOT NULL
