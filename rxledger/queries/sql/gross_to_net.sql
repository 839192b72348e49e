-- The fact's path from gross to net revenue.
-- uses: fct_brand_revenue
SELECT sale_id, brand_id, country_id, sale_month, gross_revenue, govt_rebate_amount, commercial_rebate_amount,
       chargeback_accrued, returns_on_booking_month, total_deductions, net_revenue
FROM fct_brand_revenue
