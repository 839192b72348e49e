-- Five steps per sale, summed per region and quarter.
-- uses: fct_brand_revenue
WITH steps AS (
    SELECT region, date_trunc('quarter', sale_month)::DATE AS quarter_start, gross_revenue,
           unnest([1, 2, 3, 4, 5]) AS step_no,
           unnest(['gross', 'govt_rebate', 'commercial_rebate', 'chargeback', 'returns']) AS step,
           unnest([gross_revenue, -govt_rebate_amount, -commercial_rebate_amount, -chargeback_accrued,
                   -returns_on_booking_month]) AS effect
    FROM fct_brand_revenue LEFT JOIN country_lookup USING (country_id)
    WHERE gross_revenue IS NOT NULL
)
SELECT region, quarter_start, step_no, step, sum(effect) AS amount,
       sum(sum(effect)) OVER (PARTITION BY region, quarter_start ORDER BY step_no) AS remaining,
       round((sum(effect) * 100)::HUGEINT * 100000 // nullif((sum(gross_revenue) * 100)::HUGEINT, 0), -1) / 1000
           AS pct_of_gross
FROM steps
GROUP BY region, quarter_start, step_no, step
