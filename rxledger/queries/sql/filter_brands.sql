-- The governed report under the example selection.
-- uses: rpt_governed_revenue
SELECT * FROM rpt_governed_revenue WHERE brand_name IN ('Vorquelix', 'D''Ulvaxen', 'zéphrunol')
