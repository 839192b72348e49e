-- What was accrued for each scored sale, and what was claimed.
-- uses: new_sales
SELECT sale_id, gross_revenue, chargeback_accrued,
       (SELECT sum(chargeback_actual) FROM raw_chargebacks_actual WHERE sale_id = sale.sale_id) AS actual_chargeback
FROM new_sales AS sale
