"""Last-write-wins merge of accepted messages into a stored series.

A stored series is keyed by ``(device_mac_addr, time)``.  A key touched by messages takes the
values of the latest arrival (greatest ``received_at``, then greatest ``seq``), and any message
beats a row that came from elsewhere.  Rows written by this package keep the ``seq`` of their
message, so any split of the feed into batches, and any repetition of one, gives the same table.

Winners are found by an aggregation that combines before its shuffle, so a key that many
messages share is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["device_mac_addr", "time"]


def winners(rows: DataFrame, values: list[str], also_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key of ``rows``, which have ``reception_time`` and ``seq`` (null if not from a message).

    ``also_by`` names columns that depend on the key alone, such as its day.
    """
    best = F.max(F.struct(F.col("seq").isNotNull().alias("sent"), "reception_time", "seq", *values)).alias("best")
    found = rows.groupBy(*also_by, *KEY).agg(best)
    return found.select(*also_by, "time", "device_mac_addr", *[f"best.{c}" for c in [*values, "reception_time", "seq"]])


def as_arrivals(accepted: DataFrame, values: list[str]) -> DataFrame:
    """Accepted messages with the columns of stored rows."""
    return accepted.select("time", "device_mac_addr", *values, F.col("received_at").alias("reception_time"), "seq")


def last_write_wins(accepted: DataFrame, values: list[str]) -> DataFrame:
    """Collapse repeated ``(device_mac_addr, time)`` among accepted messages to the last arrival."""
    return winners(as_arrivals(accepted, values), values)


def merge_series(stored: DataFrame, accepted: DataFrame, values: list[str]) -> DataFrame:
    """The stored series with the accepted messages merged in, one row per key.

    ``stored`` has the series columns and optionally ``seq`` (set on rows won by a message).
    ``accepted`` has the key, ``values``, ``received_at`` and ``seq``.
    """
    seq = F.col("seq") if "seq" in stored.columns else F.lit(None).cast("long").alias("seq")
    old = stored.select("time", "device_mac_addr", *values, "reception_time", seq)
    return winners(old.unionByName(as_arrivals(accepted, values)), values)
