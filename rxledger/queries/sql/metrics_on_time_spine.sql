-- Each of 24 calendar months adds up the cells within its reach.
-- uses: cell_totals
SELECT brand_id, country_id, month,
       coalesce(sum(net) FILTER (sale_month = month), 0) AS net_revenue,
       coalesce(sum(net) FILTER (sale_month BETWEEN date_trunc('year', month) AND month), 0) AS year_to_date,
       coalesce(sum(net) FILTER (date_diff('month', sale_month, month) BETWEEN 0 AND 2), 0) AS trailing_3_months,
       coalesce(sum(net) FILTER (date_diff('month', sale_month, month) BETWEEN 0 AND 11), 0) AS trailing_12_months
FROM (SELECT *, (DATE '2024-01-01' + to_months(unnest(range(24))::INTEGER))::DATE AS month FROM cell_totals)
WHERE year(sale_month) IN (2024, 2025)
GROUP BY brand_id, country_id, month
