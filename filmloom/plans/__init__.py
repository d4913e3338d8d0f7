"""Multi-stage pipelines that build the catalogue, reports and chart tables from film ids or saved files."""
