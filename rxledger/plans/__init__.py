"""Multi-step jobs that write to the warehouse: build, ingestion, incremental updates and the daily refresh."""
