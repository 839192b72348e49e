-- Whether each scored sale drew a return.
-- uses: new_sales
SELECT sale_id, EXISTS (FROM raw_returns WHERE sale_id = sale.sale_id) AS returned FROM new_sales AS sale
