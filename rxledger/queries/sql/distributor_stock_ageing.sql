-- Steps through each pair's months, never letting stock fall below zero. What remains is the newest stock.
-- uses: inventory_rollforward
WITH RECURSIVE lots AS (
    SELECT brand_id, country_id, month, greatest(units_shipped, 0) AS shipped, greatest(units_sold, 0) AS sold,
           row_number() OVER (PARTITION BY brand_id, country_id ORDER BY month) AS step
    FROM inventory_rollforward
), walk (brand_id, country_id, step, stock) AS (
    SELECT brand_id, country_id, step, 0::BIGINT FROM lots WHERE step = 1
    UNION ALL
    SELECT brand_id, country_id, step + 1, greatest(stock + shipped - sold, 0) FROM walk NATURAL JOIN lots
)
SELECT brand_id, country_id, month AS shipped_month,
       least(shipped, stock + shipped - sum(shipped) OVER newest_first)::BIGINT AS units_left,
       date_diff('month', month, max(month) OVER newest_first)::INTEGER AS age_months
FROM lots NATURAL JOIN (SELECT brand_id, country_id, max_by(stock, step) AS stock FROM walk GROUP BY ALL)
WINDOW newest_first AS (PARTITION BY brand_id, country_id ORDER BY month DESC)
QUALIFY units_left > 0
