-- Four teams' revenue in whole units, for all named brands.
-- uses: rpt_metric_divergence
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month,
       s1_team_a_no_rebates::DECIMAL(38, 0) AS team_a,
       s1_team_b_govt_only::DECIMAL(38, 0) AS team_b,
       s1_team_c_govt_and_commercial::DECIMAL(38, 0) AS team_c,
       s1_team_d_all_deductions::DECIMAL(38, 0) AS team_d,
       governed_net_revenue::DECIMAL(38, 0) AS governed_net_revenue,
       s1_variance_pct AS variance_pct
FROM rpt_metric_divergence
WHERE brand_name IS NOT NULL
