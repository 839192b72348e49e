-- Chargeback receipts row for row.
SELECT * FROM raw_chargebacks_actual
