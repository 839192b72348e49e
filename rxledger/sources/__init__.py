"""Readers and writers for the raw ledgers, general ledger CSV files and published tables."""
