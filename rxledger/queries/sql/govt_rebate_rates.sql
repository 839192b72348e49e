-- The rates among which outliers are sought.
-- uses: fct_brand_revenue
SELECT sale_id, brand_id, country_id, sale_month, govt_rebate_amount::DOUBLE / gross_revenue::DOUBLE AS rebate_rate
FROM fct_brand_revenue
WHERE brand_id IS NOT NULL AND gross_revenue > 0 AND govt_rebate_amount != 0
