"""Readers for the landed messages, the registries and the stored series."""

from fleetlake.sources.tables import read_messages, read_table, registry_scan, spread, stream_messages

__all__ = ["read_messages", "read_table", "registry_scan", "spread", "stream_messages"]
