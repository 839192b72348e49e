-- Claims and returns as one ledger.
SELECT 'chargeback' AS kind, brand_id, country_id, original_sale_month, receipt_month AS arrival_month,
       chargeback_actual AS value
FROM raw_chargebacks_actual
UNION ALL
SELECT 'return', brand_id, country_id, original_sale_month, return_month, return_value FROM raw_returns
