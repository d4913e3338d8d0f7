"""Readers and writers for Parquet tables, CSV files, sectioned reports and mutable tables."""
