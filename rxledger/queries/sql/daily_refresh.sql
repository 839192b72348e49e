-- The failing tests, with the reconciliation made against the ledger after its feed.
-- uses: check_summary
-- uses: cell_totals
-- uses: current_general_ledger
SELECT *, (SELECT count(*) FROM raw_sales) AS fact_rows, (SELECT count(*) FROM current_general_ledger) AS gl_rows
FROM (
    SELECT check_name, failures FROM check_summary WHERE check_name != 'gl_reconciliation'
    UNION ALL
    SELECT 'gl_reconciliation', count(*)
    FROM cell_totals JOIN current_general_ledger USING (brand_id, country_id)
    WHERE gl_month = sale_month AND gl_net_revenue > 0 AND 50 * abs(net - gl_net_revenue) > gl_net_revenue
)
WHERE failures > 0
