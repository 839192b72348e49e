-- The market panel with its definition flags.
SELECT *, true AS included_in_total_class, is_branded AS included_in_branded_class, sub_class AS molecule_sub_class
FROM raw_market_units
