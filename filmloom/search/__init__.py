"""Film search by criteria, saved searches, full cast and similarity."""
