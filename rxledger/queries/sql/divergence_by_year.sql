-- Each sale's difference in the four additive scenarios, summed per brand and year with and without its sign.
-- uses: rpt_metric_divergence
SELECT scenario, brand_id, date_trunc('year', sale_month)::DATE AS year_start,
       sum(abs(difference)) AS gap_by_sale,
       sum(difference) AS gap_by_year,
       round((abs(sum(difference)) * 100)::HUGEINT * 10000 // nullif((sum(abs(difference)) * 100)::HUGEINT, 0), -1) / 100
           AS persisting_pct
FROM (
    SELECT brand_id, sale_month,
           unnest(['rebate_netting', 'chargeback_timing', 'sellthrough_vs_shipin', 'returns_allocation']) AS scenario,
           unnest([s1_team_d_all_deductions - gross_revenue, s2_cash_basis - s2_accrual_basis,
                   sellthrough_units - paid_units_shipped, s4_returns_on_return_month - governed_net_revenue]) AS difference
    FROM rpt_metric_divergence
    WHERE brand_id IS NOT NULL AND sale_month IS NOT NULL
)
GROUP BY ALL
