-- Claims per brand, country and month of receipt.
SELECT brand_id, country_id, receipt_month, sum(chargeback_actual) AS chargeback_cash
FROM raw_chargebacks_actual
GROUP BY ALL
