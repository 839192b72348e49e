-- Each report row once per scenario, with that scenario's gap.
-- uses: rpt_metric_divergence
SELECT sale_id, brand_id, brand_name, country_id, sale_month,
       unnest(['rebate_netting', 'chargeback_timing', 'sellthrough_vs_shipin', 'returns_allocation',
               'market_share_denominator']) AS scenario,
       unnest([s1_variance_pct, s2_variance_pct, s3_variance_pct, s4_variance_pct, s5_market_share_spread_pp]) AS variance
FROM rpt_metric_divergence
