-- The last quarter of 2025 for each series with a year of earlier values: their mean, and the actual figure.
WITH monthly AS (
    SELECT brand_id, country_id, month, sum(units_sold_to_pharmacy)::BIGINT AS actual_units
    FROM raw_distributor_sellthrough
    WHERE brand_id IS NOT NULL AND country_id IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT brand_id, country_id, make_date(2025, unnest([10, 11, 12]), 1) AS month, avg(actual_units) AS baseline_units
    FROM monthly
    WHERE monthly.month < DATE '2025-10-01'
    GROUP BY brand_id, country_id
    HAVING count(actual_units) >= 12
)
SELECT * FROM series NATURAL LEFT JOIN monthly
