"""Column expressions: JSON payload access and casts, timestamps, buckets and health."""
