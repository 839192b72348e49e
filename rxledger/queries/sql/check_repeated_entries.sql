-- Copies of a whole row are numbered, and every copy after the first is surplus.
SELECT ledger, entry_id, count(*) AS n_records, count(*) FILTER (copy = 1) AS versions,
       coalesce(sum(amount) FILTER (copy > 1), 0) AS overstated_amount
FROM (
    SELECT 'raw_rebates_govt', rebate_id, govt_rebate_amount, row_number() OVER (PARTITION BY entry)
    FROM raw_rebates_govt AS entry
    UNION ALL
    SELECT 'raw_rebates_commercial', rebate_id, commercial_rebate_amount, row_number() OVER (PARTITION BY entry)
    FROM raw_rebates_commercial AS entry
    UNION ALL
    SELECT 'raw_chargebacks_accrual', accrual_id, chargeback_accrued, row_number() OVER (PARTITION BY entry)
    FROM raw_chargebacks_accrual AS entry
    UNION ALL
    SELECT 'raw_chargebacks_actual', receipt_id, chargeback_actual, row_number() OVER (PARTITION BY entry)
    FROM raw_chargebacks_actual AS entry
    UNION ALL
    SELECT 'raw_returns', return_id, return_value, row_number() OVER (PARTITION BY entry) FROM raw_returns AS entry
) AS entries (ledger, entry_id, amount, copy)
GROUP BY ledger, entry_id
HAVING n_records > 1
