"""Readers and writers for CSV files, Parquet tables and versioned tables."""
