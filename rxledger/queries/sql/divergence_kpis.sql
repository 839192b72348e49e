-- One headline row per scenario, over all named brands.
-- uses: scenario_gaps
SELECT scenario,
       round(sum((variance * 10)::HUGEINT) * 10 // nullif(count(variance), 0), -1) / 100 AS avg_variance,
       max(variance) AS max_variance,
       count(DISTINCT brand_id) AS brand_count,
       count(DISTINCT country_id) AS country_count
FROM unnest(['rebate_netting', 'chargeback_timing', 'sellthrough_vs_shipin', 'returns_allocation',
             'market_share_denominator']) AS scenarios (scenario)
LEFT JOIN (SELECT * FROM scenario_gaps WHERE brand_name IS NOT NULL) USING (scenario)
GROUP BY scenario
