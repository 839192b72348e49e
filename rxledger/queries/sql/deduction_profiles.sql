-- The rates by which brands are segmented.
-- uses: fct_brand_revenue
SELECT brand_id,
       sum(govt_rebate_amount) / sum(gross_revenue) AS govt_rate,
       sum(commercial_rebate_amount) / sum(gross_revenue) AS commercial_rate,
       sum(chargeback_accrued) / sum(gross_revenue) AS chargeback_rate,
       sum(returns_on_booking_month) / sum(gross_revenue) AS return_rate
FROM fct_brand_revenue SEMI JOIN brand_lookup USING (brand_id)
WHERE gross_revenue > 0
GROUP BY ALL
