"""Scans and sinks: Parquet tables, CSV files and landing-area lines."""
