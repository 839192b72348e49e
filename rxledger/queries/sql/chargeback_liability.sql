-- Accruals less receipts, added up before and through each month.
WITH monthly AS (
    SELECT brand_id, country_id, coalesce(sale_month, receipt_month) AS month,
           coalesce(sum(chargeback_accrued), 0) AS accrued, coalesce(sum(chargeback_actual), 0) AS received
    FROM (FROM raw_chargebacks_accrual UNION ALL BY NAME FROM raw_chargebacks_actual)
    WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, country_id, month,
       coalesce(sum(accrued - received) OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance,
       accrued, received, sum(accrued - received) OVER pair AS closing_balance
FROM monthly
WINDOW pair AS (PARTITION BY brand_id, country_id ORDER BY month)
