-- Sales and returns at the standard price.
SELECT source, entry_id, brand_id, units, net_price,
       units * net_price::DECIMAL(38, 2) AS valued_amount, booked_amount, booked_amount - valued_amount AS difference
FROM (
    SELECT 'sale', sale_id, brand_id, paid_units_shipped, gross_revenue FROM raw_sales
    UNION ALL SELECT 'return', return_id, brand_id, return_units, return_value FROM raw_returns
) AS entries (source, entry_id, brand_id, units, booked_amount)
LEFT JOIN brand_lookup USING (brand_id)
