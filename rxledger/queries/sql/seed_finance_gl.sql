-- The general ledger as delivered.
SELECT * FROM finance_gl
