-- Each accrued sale id with its receipts.
SELECT sale_id, chargeback_accrued, sum(chargeback_actual) AS chargeback_actual, count(receipt_id) AS receipt_count,
       sum(chargeback_actual) - chargeback_accrued AS variance_vs_accrual
FROM (SELECT sale_id, sum(chargeback_accrued) AS chargeback_accrued FROM raw_chargebacks_accrual GROUP BY ALL)
LEFT JOIN raw_chargebacks_actual USING (sale_id)
WHERE sale_id IS NOT NULL
GROUP BY sale_id, chargeback_accrued
