-- Returns row for row.
SELECT * FROM raw_returns
