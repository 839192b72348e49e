-- Each arrival weighted by the number of sales in the cell that it arrived in.
-- uses: late_arrivals
SELECT kind, arrival_month,
       sum(amount) AS ledger_amount,
       sum(amount * (sales = 0)::INTEGER) AS unmatched_amount,
       sum(amount * greatest(sales - 1, 0)) AS repeated_amount,
       sum(amount * sales) AS report_amount
FROM (
    SELECT kind, arrival_month, coalesce(value, 0)::DECIMAL(38, 2) AS amount,
           (SELECT count(*) FROM raw_sales
            WHERE brand_id = entry.brand_id AND country_id = entry.country_id AND sale_month = arrival_month) AS sales
    FROM late_arrivals AS entry
)
GROUP BY ALL
