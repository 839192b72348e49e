-- Distributor reports row for row, with the fraction sold on.
SELECT *, if(units_shipped_to_distributor != 0, units_sold_to_pharmacy / units_shipped_to_distributor, NULL)
              AS sellthrough_rate
FROM raw_distributor_sellthrough
