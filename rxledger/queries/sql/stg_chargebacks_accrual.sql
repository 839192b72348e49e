-- Chargeback accruals row for row.
SELECT * FROM raw_chargebacks_accrual
