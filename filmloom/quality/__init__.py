"""Data quality: raw data profiling, change history and catalogue validation."""
