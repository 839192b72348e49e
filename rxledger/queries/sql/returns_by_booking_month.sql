-- Returns per sale id.
SELECT sale_id, sum(return_value) AS total_return_value, sum(return_units)::BIGINT AS total_return_units
FROM raw_returns
GROUP BY ALL
