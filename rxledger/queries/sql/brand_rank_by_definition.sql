-- Both league tables, each from one window per country and year.
-- uses: fct_brand_revenue
SELECT *,
       rank() OVER (PARTITION BY country_id, year_start ORDER BY revenue_gross DESC) AS gross_rank,
       rank() OVER (PARTITION BY country_id, year_start ORDER BY net_revenue DESC) AS net_rank,
       gross_rank - net_rank AS rank_shift
FROM (
    SELECT country_id, date_trunc('year', sale_month)::DATE AS year_start, brand_id,
           sum(gross_revenue) AS revenue_gross, sum(net_revenue) AS net_revenue
    FROM fct_brand_revenue
    WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND sale_month IS NOT NULL AND gross_revenue IS NOT NULL
    GROUP BY ALL
)
