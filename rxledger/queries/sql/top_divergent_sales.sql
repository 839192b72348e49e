-- The ten widest gaps per scenario and country.
-- uses: scenario_gaps
SELECT scenario, country_id,
       (row_number() OVER (
           PARTITION BY scenario, country_id
           ORDER BY abs(variance) DESC, sale_id NULLS LAST, brand_id NULLS LAST, sale_month NULLS LAST, variance
       ))::INTEGER AS position,
       sale_id, brand_id, sale_month, variance
FROM scenario_gaps
WHERE variance IS NOT NULL AND country_id IS NOT NULL
QUALIFY position <= 10
