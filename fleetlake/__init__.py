"""Spark-native ingestion and analytics for a fleet of temperature and humidity sensors.

Raw message envelopes (topic, JSON payload, arrival time, arrival number) are validated,
normalised and merged into two day-partitioned Parquet series, ``sensor_data`` and
``device_heartbeats``.  On top of them the package serves the latest reading and health of
each device, 30-minute and hourly rollups, retention and catalog reports, in batch or with
Structured Streaming.
"""

from fleetlake.config import configure, job_workspace

__all__ = ["configure", "job_workspace"]
