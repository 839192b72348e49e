-- Each cell's net revenue with its sales' rebates swapped for the rebates booked in it.
-- uses: fct_brand_revenue
SELECT brand_id, country_id, month,
       if(bool_or(is_sale), sum(governed), 0) AS sale_month_net,
       if(sale_month_net IS NULL, NULL, coalesce(sum(as_booked), 0)) AS booking_month_net,
       round((abs(sale_month_net - booking_month_net) * 100)::HUGEINT * 10000
             // nullif((sale_month_net * 100)::HUGEINT, 0), -1) / 100 AS variance_pct
FROM (
    SELECT true, brand_id, country_id, sale_month, net_revenue,
           gross_revenue - chargeback_accrued - returns_on_booking_month
    FROM fct_brand_revenue
    UNION ALL SELECT false, brand_id, country_id, rebate_month, NULL, -govt_rebate_amount FROM raw_rebates_govt
    UNION ALL SELECT false, brand_id, country_id, rebate_month, NULL, -commercial_rebate_amount FROM raw_rebates_commercial
) AS entries (is_sale, brand_id, country_id, month, governed, as_booked)
WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND month IS NOT NULL
GROUP BY brand_id, country_id, month
