-- Each sale against its sub-class market.
-- uses: market_sub_class_totals
SELECT sale_id, brand_id, country_id, sale_month, paid_units_shipped AS units_sold,
       coalesce(sub_class_units, 0) AS market_units,
       CASE WHEN brand_name IS NULL THEN 'unknown_brand'
            WHEN month IS NULL THEN 'no_market'
            WHEN market_units = 0 THEN 'zero_market'
            WHEN units_sold IS NULL THEN 'no_units'
            WHEN units_sold > market_units THEN 'exceeds_market'
       END AS cause
FROM raw_sales
LEFT JOIN brand_lookup USING (brand_id)
LEFT JOIN (SELECT *, month AS sale_month FROM market_sub_class_totals)
    USING (therapeutic_class, sub_class, country_id, sale_month)
WHERE cause IS NOT NULL
