-- Subtotals along both hierarchies.
-- uses: fct_brand_revenue
SELECT (3 - bit_count(grouping(therapeutic_class, sub_class, brand_id)))::INTEGER AS product_level,
       (2 - bit_count(grouping(region, country_id)))::INTEGER AS geo_level,
       therapeutic_class, sub_class, brand_id, region, country_id,
       sum(gross_revenue) AS revenue_gross, sum(net_revenue) AS net_revenue, sum(units_sold)::BIGINT AS units_sold,
       round((sum(net_revenue) * 100)::HUGEINT * 100000 // nullif((sum(gross_revenue) * 100)::HUGEINT, 0), -1) / 1000
           AS margin_pct
FROM fct_brand_revenue LEFT JOIN country_lookup USING (country_id)
GROUP BY ROLLUP (therapeutic_class, sub_class, brand_id), ROLLUP (region, country_id)
HAVING count(*) > 0
