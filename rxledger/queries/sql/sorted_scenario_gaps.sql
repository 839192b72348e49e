-- All gaps of each scenario and country in order, from which exact quantiles can be read.
-- uses: scenario_gaps
SELECT scenario, country_id, list(variance ORDER BY variance) AS gaps
FROM scenario_gaps
WHERE variance IS NOT NULL AND country_id IS NOT NULL
GROUP BY ALL
