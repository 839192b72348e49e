-- Three market shares, for all named brands.
-- uses: rpt_metric_divergence
SELECT brand_name, country_id, left(sale_month::VARCHAR, 7) AS month,
       s5_market_share_sub_class AS share_sub_class,
       s5_market_share_branded_only AS share_branded_only,
       s5_market_share_total_class AS share_total_class,
       governed_market_share_pct AS governed_share,
       s5_market_share_spread_pp AS spread_pp
FROM rpt_metric_divergence
WHERE brand_name IS NOT NULL
