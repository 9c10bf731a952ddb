"""Jobs that read and write tables: the day-partitioned store, ingestion and upkeep."""
