-- The market panel as delivered.
SELECT * FROM raw_market_units
