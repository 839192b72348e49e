-- The size of every object in the warehouse.
-- uses: fct_brand_revenue
-- uses: dim_brands
-- uses: dim_countries
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS kind, row_count, column_count, net_total
FROM (
    SELECT 'seed_finance_gl', 'seeds', count(*), 5, sum(gl_net_revenue) FROM finance_gl
    UNION ALL SELECT 'stg_sales', 'staging', count(*), 9, NULL FROM raw_sales
    UNION ALL SELECT 'stg_rebates_govt', 'staging', count(*), 7, NULL FROM raw_rebates_govt
    UNION ALL SELECT 'stg_rebates_commercial', 'staging', count(*), 7, NULL FROM raw_rebates_commercial
    UNION ALL SELECT 'stg_chargebacks_accrual', 'staging', count(*), 6, NULL FROM raw_chargebacks_accrual
    UNION ALL SELECT 'stg_chargebacks_actual', 'staging', count(*), 8, NULL FROM raw_chargebacks_actual
    UNION ALL SELECT 'stg_returns', 'staging', count(*), 8, NULL FROM raw_returns
    UNION ALL SELECT 'stg_sellthrough', 'staging', count(*), 9, NULL FROM raw_distributor_sellthrough
    UNION ALL SELECT 'dim_brands', 'dimensions', count(*), 5, NULL FROM dim_brands
    UNION ALL SELECT 'dim_countries', 'dimensions', count(*), 4, NULL FROM dim_countries
    UNION ALL SELECT 'dim_market_class', 'dimensions', count(*), 10, NULL FROM raw_market_units
    UNION ALL SELECT 'fct_brand_revenue', 'facts', count(*), 24, sum(net_revenue) FROM fct_brand_revenue
    UNION ALL SELECT 'rpt_governed_revenue', 'reports', count(*), 24, sum(round(net_revenue))::DECIMAL(38, 2)
              FROM fct_brand_revenue
    UNION ALL SELECT 'rpt_metric_divergence', 'reports', count(*), 41, sum(net_revenue) FROM fct_brand_revenue
    UNION ALL SELECT 'time_spine', 'metrics', DATE '2026-01-01' - DATE '2024-01-01', 1, NULL
) AS objects (model, layer, row_count, column_count, net_total)
