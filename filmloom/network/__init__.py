"""Collaboration graph analysis. Labels, distances and scores propagate via films, avoiding pairwise person edges."""
