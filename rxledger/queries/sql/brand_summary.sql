-- The governed report per brand name.
-- uses: rpt_governed_revenue
SELECT brand_name,
       (sum(gross_revenue) * 0.000001)::DECIMAL(38, 2) AS gross_revenue_m,
       (sum(net_revenue) * 0.000001)::DECIMAL(38, 2) AS net_revenue_m,
       round(sum((net_revenue_margin_pct * 100)::HUGEINT) // nullif(count(net_revenue_margin_pct), 0), -1) / 100
           AS avg_margin_pct,
       sum(units_sold_ship_in)::BIGINT AS total_units_sold,
       round(sum((market_share_pct * 100)::HUGEINT) // nullif(count(market_share_pct), 0), -1) / 100
           AS avg_market_share_pct
FROM rpt_governed_revenue
WHERE brand_name IS NOT NULL
GROUP BY ALL
