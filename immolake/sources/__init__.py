"""Readers and writers for source CSV files, Parquet layers, the audit trail and databases."""
