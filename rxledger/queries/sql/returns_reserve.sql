-- The full triangle of cumulative returns at the end of 2025, its factors and their products.
WITH known AS (
    SELECT country_id, original_sale_month, return_value,
           date_diff('month', original_sale_month, return_month) AS lag,
           date_diff('month', original_sale_month, DATE '2025-12-01') AS age
    FROM raw_returns
    WHERE country_id IS NOT NULL AND return_value IS NOT NULL AND lag BETWEEN 0 AND age
), triangle AS (
    SELECT country_id, original_sale_month, age, step, coalesce(sum(return_value) FILTER (lag <= step), 0) AS cumulative
    FROM (SELECT *, unnest(range(age + 1)) AS step FROM known)
    GROUP BY country_id, original_sale_month, age, step
), factors AS (
    SELECT country_id, this.step,
           coalesce(sum(next.cumulative)::DOUBLE / nullif(sum(this.cumulative), 0)::DOUBLE, 1) AS factor
    FROM triangle AS this JOIN triangle AS next USING (country_id, original_sale_month)
    WHERE next.step = this.step + 1
    GROUP BY ALL
)
SELECT *, known_value::DOUBLE * development_factor AS ultimate_value
FROM (
    SELECT country_id, original_sale_month, cumulative AS known_value,
           (SELECT coalesce(product(factor ORDER BY step DESC), 1) FROM factors
            WHERE country_id = latest.country_id AND step >= latest.age) AS development_factor
    FROM triangle AS latest
    WHERE step = age
)
