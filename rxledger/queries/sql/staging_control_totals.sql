-- Rows, sales and main figure of each staging view per month.
SELECT view_name, month, count(*) AS row_count, count(DISTINCT sale_id) AS sale_count, sum(amount) AS control_total
FROM (
    SELECT 'stg_sales', sale_month, sale_id, gross_revenue FROM raw_sales
    UNION ALL SELECT 'stg_rebates_govt', rebate_month, sale_id, govt_rebate_amount FROM raw_rebates_govt
    UNION ALL SELECT 'stg_rebates_commercial', rebate_month, sale_id, commercial_rebate_amount FROM raw_rebates_commercial
    UNION ALL SELECT 'stg_chargebacks_accrual', sale_month, sale_id, chargeback_accrued FROM raw_chargebacks_accrual
    UNION ALL SELECT 'stg_chargebacks_actual', receipt_month, sale_id, chargeback_actual FROM raw_chargebacks_actual
    UNION ALL SELECT 'stg_returns', return_month, sale_id, return_value FROM raw_returns
    UNION ALL SELECT 'stg_sellthrough', month, sale_id, units_sold_to_pharmacy FROM raw_distributor_sellthrough
) AS entries (view_name, month, sale_id, amount)
GROUP BY ALL
