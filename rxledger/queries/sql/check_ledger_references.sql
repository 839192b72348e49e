-- Each ledger entry tested against the sales with its id.
SELECT * FROM (
    SELECT ledger, entry_id, sale_id,
           CASE WHEN sale_id IS NULL THEN 'no_sale_id'
                WHEN NOT EXISTS (FROM raw_sales WHERE sale_id = entry.sale_id) THEN 'unknown_sale'
                WHEN NOT EXISTS (FROM raw_sales WHERE sale_id = entry.sale_id AND brand_id = entry.brand_id
                                                  AND country_id = entry.country_id) THEN 'wrong_cell'
                WHEN month < (SELECT min(sale_month) FROM raw_sales WHERE sale_id = entry.sale_id) THEN 'before_sale'
           END AS fault
    FROM (
        SELECT 'raw_rebates_govt', rebate_id, sale_id, brand_id, country_id, rebate_month FROM raw_rebates_govt
        UNION ALL
        SELECT 'raw_rebates_commercial', rebate_id, sale_id, brand_id, country_id, rebate_month
        FROM raw_rebates_commercial
        UNION ALL
        SELECT 'raw_chargebacks_accrual', accrual_id, sale_id, brand_id, country_id, sale_month
        FROM raw_chargebacks_accrual
        UNION ALL
        SELECT 'raw_chargebacks_actual', receipt_id, sale_id, brand_id, country_id, receipt_month
        FROM raw_chargebacks_actual
        UNION ALL
        SELECT 'raw_distributor_sellthrough', sellthrough_id, sale_id, brand_id, country_id, month
        FROM raw_distributor_sellthrough
        UNION ALL
        SELECT 'raw_returns', return_id, sale_id, brand_id, country_id, return_month FROM raw_returns
    ) AS entry (ledger, entry_id, sale_id, brand_id, country_id, month)
)
WHERE fault IS NOT NULL
