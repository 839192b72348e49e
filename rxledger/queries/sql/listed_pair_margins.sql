-- The margins to which brand and country effects are fitted.
-- uses: fct_brand_revenue
SELECT brand_id, country_id, count(*) AS sale_rows, 100 * sum(net_revenue) / sum(gross_revenue) AS margin_pct
FROM fct_brand_revenue SEMI JOIN brand_lookup USING (brand_id) SEMI JOIN country_lookup USING (country_id)
WHERE gross_revenue > 0
GROUP BY ALL
