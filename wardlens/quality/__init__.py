"""Data quality checks for the extracts. Parquet enforces no keys or limits, so these queries count violations."""
