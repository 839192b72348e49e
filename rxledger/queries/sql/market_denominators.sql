-- Each sub-class market beside its class.
-- uses: market_sub_class_totals
-- uses: market_class_totals
SELECT * FROM market_sub_class_totals NATURAL JOIN market_class_totals
