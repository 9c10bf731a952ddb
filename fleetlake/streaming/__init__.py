"""Continuous ingestion with Structured Streaming, reusing the batch jobs per micro-batch."""
