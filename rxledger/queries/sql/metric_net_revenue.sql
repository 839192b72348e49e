-- Net revenue per brand and month.
-- uses: fct_brand_revenue
SELECT brand_id, sale_month AS period_start, sum(net_revenue) AS net_revenue FROM fct_brand_revenue GROUP BY ALL
