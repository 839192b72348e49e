-- The failing rows of each of the twelve tests, counted.
-- uses: check_unique
-- uses: check_not_null
-- uses: check_accepted_values
-- uses: reconcile_with_gl
SELECT check_name, count(failed.check_name) AS failures, failures = 0 AS passed
FROM unnest(['unique_sale_id', 'not_null_sale_id', 'not_null_brand_id', 'not_null_country_id', 'not_null_sale_month',
             'not_null_gross_revenue', 'not_null_net_revenue', 'not_null_units_sold',
             'not_null_market_share_pct_sub_class', 'accepted_values_brand_id', 'accepted_values_country_id',
             'gl_reconciliation']) AS tests (check_name)
LEFT JOIN (
    SELECT 'unique_sale_id' FROM check_unique
    UNION ALL SELECT 'not_null_' || column_name FROM check_not_null
    UNION ALL SELECT 'accepted_values_' || column_name FROM check_accepted_values
    UNION ALL SELECT 'gl_reconciliation' FROM reconcile_with_gl
) AS failed (check_name) USING (check_name)
GROUP BY check_name
