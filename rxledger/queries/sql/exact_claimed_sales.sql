-- The true number of distinct sales claimed on, per country and period.
SELECT grain, date_trunc(grain, receipt_month)::DATE AS period_start, country_id,
       count(*) AS receipts, count(DISTINCT sale_id) AS claimed_sales
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM raw_chargebacks_actual)
WHERE sale_id IS NOT NULL AND country_id IS NOT NULL AND receipt_month IS NOT NULL
GROUP BY ALL
