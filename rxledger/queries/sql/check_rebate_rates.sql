-- Each invoiced sale's rebates of each type against their band, in percent.
WITH rebates (sale_id, rebate_type, band, nominal_rate, booked_amount) AS (
    SELECT sale_id, 'govt', 8, max(govt_rebate_pct_applied), coalesce(sum(govt_rebate_amount), 0)
    FROM raw_rebates_govt GROUP BY sale_id
    UNION ALL
    SELECT sale_id, 'commercial', 12, max(commercial_rebate_pct_applied), coalesce(sum(commercial_rebate_amount), 0)
    FROM raw_rebates_commercial GROUP BY sale_id
)
SELECT sale_id, rebate_type, gross_revenue, nominal_rate, expected::DECIMAL(38, 2) AS expected_amount, booked_amount
FROM (SELECT *, gross_revenue::DECIMAL(38, 2) * nominal_rate AS expected FROM raw_sales JOIN rebates USING (sale_id))
WHERE gross_revenue > 0 AND 100 * abs(booked_amount - expected) > band * abs(expected)
