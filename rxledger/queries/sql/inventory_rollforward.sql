-- Shipments less sales, added up before and through each month.
WITH monthly AS (
    SELECT brand_id, country_id, month,
           coalesce(sum(units_shipped_to_distributor), 0)::BIGINT AS units_shipped,
           coalesce(sum(units_sold_to_pharmacy), 0)::BIGINT AS units_sold,
           sum(units_in_distributor_inventory)::BIGINT AS reported_units
    FROM raw_distributor_sellthrough
    WHERE brand_id IS NOT NULL AND country_id IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, country_id, month,
       coalesce(sum(units_shipped - units_sold) OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS opening_units,
       units_shipped, units_sold, opening_units + units_shipped - units_sold AS closing_units,
       reported_units, reported_units - closing_units AS unexplained_units
FROM monthly
WINDOW pair AS (PARTITION BY brand_id, country_id ORDER BY month)
