-- Summed units over summed markets, per brand, country and quarter.
-- uses: fct_brand_revenue
SELECT brand_id, country_id, date_trunc('quarter', sale_month)::DATE AS quarter_start,
       sum(units_sold)::BIGINT AS units_sold,
       sum(sub_class_total_units)::BIGINT AS market_denominator_units,
       round(sum(units_sold) * 100000 // nullif(sum(sub_class_total_units), 0), -1) / 1000 AS market_share_pct
FROM fct_brand_revenue
GROUP BY ALL
