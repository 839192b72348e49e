-- Arrivals by their distance from the sale month, added up.
-- uses: late_arrivals
SELECT *,
       sum(amount) OVER (cohort ORDER BY lag_months) AS cumulative_amount,
       round((cumulative_amount * 100)::HUGEINT * 100000 // nullif((sum(amount) OVER cohort * 100)::HUGEINT, 0), -1) / 1000
           AS cumulative_pct
FROM (
    SELECT kind, country_id, original_sale_month,
           date_diff('month', original_sale_month, arrival_month)::INTEGER AS lag_months,
           count(*) AS entries, sum(value) AS amount
    FROM late_arrivals
    WHERE value IS NOT NULL AND country_id IS NOT NULL AND lag_months IS NOT NULL
    GROUP BY ALL
)
WINDOW cohort AS (PARTITION BY kind, country_id, original_sale_month)
