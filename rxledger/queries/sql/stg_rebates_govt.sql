-- Government rebates row for row.
SELECT * FROM raw_rebates_govt
