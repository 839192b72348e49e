-- Accrual and cash basis in whole units, for all named brands.
-- uses: rpt_metric_divergence
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month,
       s2_accrual_basis::DECIMAL(38, 0) AS accrual_basis,
       s2_cash_basis::DECIMAL(38, 0) AS cash_basis,
       governed_net_revenue::DECIMAL(38, 0) AS governed_net_revenue,
       s2_variance_pct AS variance_pct
FROM rpt_metric_divergence
WHERE brand_name IS NOT NULL
