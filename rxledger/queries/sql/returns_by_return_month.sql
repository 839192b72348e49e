-- Returns per brand, country and month of return.
SELECT brand_id, country_id, return_month, sum(return_value) AS return_value_received FROM raw_returns GROUP BY ALL
