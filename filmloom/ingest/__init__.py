"""Ingestion: fetch films by ID from the film service and build the raw film table from the responses."""
