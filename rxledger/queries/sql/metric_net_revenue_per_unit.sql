-- Summed net revenue over summed units, per brand and year.
-- uses: fct_brand_revenue
SELECT brand_id, date_trunc('year', sale_month)::DATE AS year_start,
       sum(net_revenue) AS net_revenue,
       sum(units_sold)::BIGINT AS units_sold,
       ((sum(net_revenue) * 1000)::HUGEINT // nullif(sum(units_sold), 0) * 0.001)::DECIMAL(38, 2) AS net_revenue_per_unit
FROM fct_brand_revenue
GROUP BY ALL
