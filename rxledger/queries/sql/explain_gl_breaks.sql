-- Each break with the deduction closest to its gap.
-- uses: reconcile_with_gl
-- uses: cell_totals
WITH gaps AS (
    SELECT *, gl_net_revenue - net AS gap FROM reconcile_with_gl JOIN cell_totals USING (brand_id, country_id, sale_month)
), measured AS (
    SELECT *, [abs(gap - amount) FOR amount IN deductions] AS distances FROM gaps
), judged AS (
    SELECT *, if(50 * list_min(distances) <= gl_net_revenue, list_position(distances, list_min(distances)), NULL) AS best
    FROM measured
)
SELECT brand_id, country_id, sale_month, gl_net_revenue, gap,
       coalesce(['govt_rebate', 'commercial_rebate', 'chargeback', 'returns'][best], 'unexplained') AS likely_cause,
       gap - coalesce(deductions[best], 0) AS residual
FROM judged
