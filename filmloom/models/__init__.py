"""Spark ML models trained on the catalogue. Each is evaluated on a held-out set of films."""
