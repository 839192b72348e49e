-- Each brand's month joined to the months one and twelve before it.
-- uses: fct_brand_revenue
WITH monthly AS (
    SELECT brand_id, sale_month, sum(net_revenue) AS net, (sum(net_revenue) * 100)::HUGEINT AS cents
    FROM fct_brand_revenue
    WHERE brand_id IS NOT NULL AND sale_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.brand_id, this.sale_month, this.net AS net_revenue,
       last_month.net AS prior_month_net, last_year.net AS prior_year_net,
       round((this.cents - last_month.cents) * 10000 // nullif(abs(last_month.cents), 0), -1) / 100 AS month_growth_pct,
       round((this.cents - last_year.cents) * 10000 // nullif(abs(last_year.cents), 0), -1) / 100 AS year_growth_pct
FROM monthly AS this
LEFT JOIN monthly AS last_month
       ON last_month.brand_id = this.brand_id AND last_month.sale_month + INTERVAL 1 MONTH = this.sale_month
LEFT JOIN monthly AS last_year
       ON last_year.brand_id = this.brand_id AND last_year.sale_month + INTERVAL 1 YEAR = this.sale_month
