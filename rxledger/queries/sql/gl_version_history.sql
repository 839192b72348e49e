-- Each upsert with its neighbours, from one window per cell.
-- uses: valid_gl_changes
SELECT change_id, changed_at, brand_id, country_id, gl_month,
       count(*) FILTER (op = 'upsert') OVER cell AS version,
       gl_gross_revenue, gl_net_revenue,
       if(lag(op) OVER cell = 'upsert', gl_net_revenue::DECIMAL(38, 2) - lag(gl_net_revenue) OVER cell, NULL) AS net_change,
       lead(change_id) OVER cell AS ended_by_change_id,
       ended_by_change_id IS NULL AS is_current
FROM valid_gl_changes
WINDOW cell AS (PARTITION BY brand_id, country_id, gl_month ORDER BY change_id)
QUALIFY op = 'upsert'
