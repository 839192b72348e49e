"""Statistical models of the ledger data. Fitting triggers Spark jobs, so these functions are not lazy."""
