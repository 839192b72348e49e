-- The ledger after its whole feed.
-- uses: deciding_gl_changes
SELECT *, NULL::BIGINT AS last_change_id
FROM finance_gl ANTI JOIN deciding_gl_changes USING (brand_id, country_id, gl_month)
UNION ALL
SELECT brand_id, country_id, gl_month, gl_gross_revenue, gl_net_revenue, change_id
FROM deciding_gl_changes
WHERE op = 'upsert'
