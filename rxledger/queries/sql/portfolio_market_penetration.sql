-- Own units over the class's, per country and quarter.
WITH markets AS (
    SELECT therapeutic_class, country_id, date_trunc('quarter', month)::DATE AS quarter_start,
           coalesce(sum(total_units), 0)::BIGINT AS market_units
    FROM raw_market_units
    WHERE therapeutic_class IS NOT NULL AND country_id IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), own AS (
    SELECT *, date_trunc('quarter', sale_month)::DATE AS quarter_start FROM raw_sales JOIN brand_lookup USING (brand_id)
)
SELECT therapeutic_class, country_id, quarter_start,
       count(DISTINCT brand_id) AS brand_count,
       coalesce(sum(paid_units_shipped), 0)::BIGINT AS units_sold,
       market_units,
       round(units_sold::HUGEINT * 100000 // nullif(market_units, 0), -1) / 1000 AS penetration_pct
FROM markets LEFT JOIN own USING (therapeutic_class, country_id, quarter_start)
GROUP BY therapeutic_class, country_id, quarter_start, market_units
