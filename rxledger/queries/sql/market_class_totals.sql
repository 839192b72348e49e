-- All and branded units of each fully named class market.
SELECT therapeutic_class, country_id, month,
       coalesce(sum(total_units), 0)::BIGINT AS total_class_units,
       coalesce(sum(total_units) FILTER (is_branded), 0)::BIGINT AS branded_class_units
FROM raw_market_units
WHERE therapeutic_class IS NOT NULL AND country_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
