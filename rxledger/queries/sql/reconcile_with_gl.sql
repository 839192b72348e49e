-- The positive ledger rows more than a fiftieth away from their cell.
-- uses: cell_totals
SELECT brand_id, country_id, sale_month, net AS governed_net_revenue, gl_net_revenue,
       abs(net - gl_net_revenue)::DOUBLE / gl_net_revenue::DOUBLE AS variance_pct
FROM cell_totals NATURAL JOIN (SELECT *, gl_month AS sale_month FROM finance_gl WHERE gl_net_revenue > 0)
WHERE 50 * abs(net - gl_net_revenue) > gl_net_revenue
