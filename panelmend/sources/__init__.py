"""Data sources: Parquet tables, web service replies and legacy CSV run logs."""
