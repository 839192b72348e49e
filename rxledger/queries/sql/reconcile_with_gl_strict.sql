-- Both sides' cells, fully joined and classified.
-- uses: cell_totals
WITH booked AS (
    SELECT brand_id, country_id, gl_month AS sale_month, sum(gl_net_revenue) AS gl_net_revenue, count(*) AS entries
    FROM finance_gl
    WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND gl_month IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, country_id, sale_month AS month, net AS governed_net_revenue, gl_net_revenue,
       coalesce(entries, 0) AS gl_rows, net - gl_net_revenue AS difference,
       CASE WHEN entries IS NULL THEN 'missing_in_gl'
            WHEN deductions IS NULL THEN 'missing_in_fact'
            WHEN entries > 1 THEN 'repeated_gl'
            WHEN difference IS NULL THEN 'no_amount'
            WHEN 50 * abs(difference) > abs(gl_net_revenue) THEN 'break'
       END AS status
FROM cell_totals NATURAL FULL JOIN booked
WHERE status IS NOT NULL
