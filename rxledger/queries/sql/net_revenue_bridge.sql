-- Every cell beside the same cell a year before, either of which may be absent, and the effects summed per brand.
-- uses: fct_brand_revenue
WITH cells AS (
    SELECT brand_id, [country_id] AS country, sale_month, true AS sold, sum(gross_revenue) AS gross,
           sum(units_sold) FILTER (gross_revenue IS NOT NULL) AS units, sum(net_revenue) AS net
    FROM fct_brand_revenue
    WHERE brand_id IS NOT NULL AND sale_month IS NOT NULL
    GROUP BY brand_id, country_id, sale_month
), compared AS (
    SELECT brand_id, sale_month, this, earlier, coalesce(this.net, 0) - coalesce(earlier.net, 0) AS change,
           coalesce(this.units > 0 AND earlier.units > 0, false) AS traded
    FROM cells AS this
    FULL JOIN (SELECT * REPLACE ((sale_month + INTERVAL 1 YEAR)::DATE AS sale_month) FROM cells) AS earlier
        USING (brand_id, country, sale_month)
)
SELECT brand_id, sale_month,
       sum(earlier.net) AS prior_year_net,
       sum(if(traded, (earlier.gross * 1000)::HUGEINT * (this.units - earlier.units) // earlier.units * 0.001, 0)
           ::DECIMAL(38, 2)) AS volume_effect,
       sum(if(traded, this.gross - earlier.gross, 0)) - volume_effect AS price_effect,
       sum(if(traded, earlier.gross - earlier.net - (this.gross - this.net), 0)) AS deduction_effect,
       sum(if(earlier.sold, 0, change)) AS entered_effect,
       sum(if(this.sold, 0, change)) AS left_effect,
       sum(if(this.sold AND earlier.sold AND NOT traded, change, 0)) AS other_effect,
       sum(this.net) AS net_revenue
FROM compared
WHERE sale_month <= (SELECT max(sale_month) FROM cells)
GROUP BY brand_id, sale_month
