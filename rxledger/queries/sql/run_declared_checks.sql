-- The 45 standard tests. Each tested column is laid out as values with their counts, and judged by kind.
-- uses: fct_brand_revenue
-- uses: check_summary
WITH ids (model, own_id) AS (
    VALUES ('fct_brand_revenue', 'sale_id'), ('stg_sales', 'sale_id'), ('stg_rebates_govt', 'rebate_id'),
           ('stg_rebates_commercial', 'rebate_id'), ('stg_chargebacks_accrual', 'accrual_id'),
           ('stg_chargebacks_actual', 'receipt_id'), ('stg_returns', 'return_id'), ('stg_sellthrough', 'sellthrough_id')
), entries (model, own, sale, brand, country) AS (
    SELECT 'fct_brand_revenue', sale_id, sale_id, brand_id, country_id FROM fct_brand_revenue
    UNION ALL SELECT 'stg_sales', sale_id, sale_id, brand_id, country_id FROM raw_sales
    UNION ALL SELECT 'stg_rebates_govt', rebate_id, sale_id, brand_id, country_id FROM raw_rebates_govt
    UNION ALL SELECT 'stg_rebates_commercial', rebate_id, sale_id, brand_id, country_id FROM raw_rebates_commercial
    UNION ALL SELECT 'stg_chargebacks_accrual', accrual_id, sale_id, brand_id, country_id FROM raw_chargebacks_accrual
    UNION ALL SELECT 'stg_chargebacks_actual', receipt_id, sale_id, brand_id, country_id FROM raw_chargebacks_actual
    UNION ALL SELECT 'stg_returns', return_id, sale_id, brand_id, country_id FROM raw_returns
    UNION ALL SELECT 'stg_sellthrough', sellthrough_id, sale_id, brand_id, country_id FROM raw_distributor_sellthrough
), verdicts (model, test_kind, column_name, failures, failing_rows) AS (
    SELECT model, 'unique', own_id, count(times), coalesce(sum(times), 0)
    FROM ids
    LEFT JOIN (SELECT model, count(own) AS times FROM entries GROUP BY model, own HAVING times > 1) USING (model)
    GROUP BY model, own_id
    UNION ALL SELECT model, 'accepted_values', 'brand_id', count(DISTINCT brand), count(brand)
    FROM ids LEFT JOIN (FROM entries ANTI JOIN brand_lookup ON brand = brand_id) USING (model) GROUP BY model
    UNION ALL SELECT model, 'accepted_values', 'country_id', count(DISTINCT country), count(country)
    FROM ids LEFT JOIN (FROM entries ANTI JOIN country_lookup ON country = country_id) USING (model) GROUP BY model
    UNION ALL SELECT model, 'not_null', 'sale_id', (SELECT count(*) - count(sale) FROM entries WHERE model = ids.model), NULL
    FROM ids WHERE model != 'fct_brand_revenue'
    UNION ALL SELECT 'fct_brand_revenue', 'not_null', check_name[10:], failures, NULL
    FROM check_summary WHERE check_name LIKE 'not_null%'
    UNION ALL SELECT 'fct_brand_revenue', check_name, 'net_revenue', failures, NULL
    FROM check_summary WHERE check_name = 'gl_reconciliation'
    UNION ALL SELECT 'seed_finance_gl', 'not_null', name, (SELECT count(*) FROM finance_gl) - value, NULL
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM finance_gl) ON COLUMNS(*))
)
SELECT model, test_kind, column_name, failures, coalesce(failing_rows, failures)::BIGINT AS failing_rows,
       failures = 0 AS passed
FROM verdicts
