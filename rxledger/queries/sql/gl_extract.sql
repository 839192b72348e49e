-- The fact per cell, null keys included, under the ledger's column names.
-- uses: fct_brand_revenue
SELECT brand_id, country_id, sale_month AS gl_month,
       sum(gross_revenue) AS gl_gross_revenue, sum(net_revenue) AS gl_net_revenue
FROM fct_brand_revenue
GROUP BY ALL
