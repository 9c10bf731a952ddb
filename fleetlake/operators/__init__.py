"""DataFrame-to-DataFrame operators: message checks, merges, views and rollups."""
