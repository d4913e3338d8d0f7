"""Transform the raw film table into a typed catalogue of released films, deduplicated by id."""
