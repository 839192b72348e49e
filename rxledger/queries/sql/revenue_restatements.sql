-- Works back from each cell's final net revenue, undoing the late entries month by month.
-- uses: cell_totals
WITH late AS (
    SELECT brand_id, country_id, sale_month, restated_in, coalesce(sum(amount), 0) AS late_deductions
    FROM raw_sales
    JOIN (
        SELECT sale_id, rebate_month, govt_rebate_amount FROM raw_rebates_govt
        UNION ALL SELECT sale_id, rebate_month, commercial_rebate_amount FROM raw_rebates_commercial
        UNION ALL SELECT sale_id, return_month, return_value FROM raw_returns
    ) AS entries (sale_id, restated_in, amount) USING (sale_id)
    WHERE restated_in > sale_month AND gross_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, country_id, sale_month, restated_in,
       net + sum(late_deductions) OVER (PARTITION BY brand_id, country_id, sale_month ORDER BY restated_in DESC)
           AS net_before,
       late_deductions, net_before - late_deductions AS net_after
FROM late JOIN cell_totals USING (brand_id, country_id, sale_month)
