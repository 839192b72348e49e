-- Four metrics per sale id.
-- uses: fct_brand_revenue
SELECT sale_id, sum(net_revenue) AS net_revenue, sum(total_deductions) AS total_deductions,
       sum(units_sold)::BIGINT AS units_sold, sum(return_units)::BIGINT AS return_units
FROM fct_brand_revenue
GROUP BY ALL
