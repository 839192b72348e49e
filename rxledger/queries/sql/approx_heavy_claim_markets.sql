-- The pairs with at least one receipt in 200.
SELECT brand_id, country_id, count(*) AS estimated_receipts, (sum(count(*)) OVER ())::BIGINT AS total_receipts
FROM raw_chargebacks_actual
WHERE brand_id IS NOT NULL AND country_id IS NOT NULL
GROUP BY brand_id, country_id
QUALIFY 200 * estimated_receipts >= total_receipts
