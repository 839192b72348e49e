-- The fact summed per fully named brand, country and month.
-- uses: fct_brand_revenue
SELECT brand_id, country_id, sale_month, sum(net_revenue) AS net,
       [sum(govt_rebate_amount), sum(commercial_rebate_amount), sum(chargeback_accrued), sum(returns_on_booking_month)]
           AS deductions,
       sum(units_sold)::BIGINT AS shipped, sum(units_sellthrough)::BIGINT AS sold_on
FROM fct_brand_revenue
WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND sale_month IS NOT NULL
GROUP BY brand_id, country_id, sale_month
