"""Read-side views over the stored series: latest rows, health and recent counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.health import health_status
from fleetlake.functions.timestamps import utc_instant
from fleetlake.operators.rollups import rollup_hourly

READING_COLUMNS = ["device_mac_addr", "time", "temperature", "humidity", "reception_time"]
HEALTH_COLUMNS = [
    "device_mac_addr",
    "last_heartbeat",
    "rssi",
    "free_heap",
    "uptime",
    "min_heap",
    "ntp_sync",
    "health_status",
]


def latest_per_device(series: DataFrame) -> DataFrame:
    """The row with the greatest event time of each device.

    Planned as a per-device top-1 that is applied before and after the shuffle, so even a
    device holding a large share of the rows sends one row per input partition.
    Identical repeated rows tie and one of them is kept.
    """
    order = Window.partitionBy("device_mac_addr").orderBy(F.col("time").desc())
    return series.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each device's latest reading by event time; a late arrival never displaces a newer one."""
    return latest_per_device(readings.select(*READING_COLUMNS)).select(*READING_COLUMNS)


def device_health(heartbeats: DataFrame, as_of) -> DataFrame:
    """Each device's latest heartbeat with its metrics and health status at ``as_of``."""
    as_of = utc_instant(as_of)
    latest = latest_per_device(heartbeats)
    return latest.select(
        "device_mac_addr",
        F.col("time").alias("last_heartbeat"),
        "rssi",
        "free_heap",
        "uptime",
        "min_heap",
        "ntp_sync",
        health_status(F.col("time"), as_of).alias("health_status"),
    )


def heartbeat_status(heartbeats: DataFrame, as_of) -> DataFrame:
    """Health status of every distinct stored heartbeat by its age at ``as_of``."""
    as_of = utc_instant(as_of)
    return (
        heartbeats.select("device_mac_addr", "time")
        .dropDuplicates(["device_mac_addr", "time"])
        .withColumn("health_status", health_status(F.col("time"), as_of))
    )


def health_status_counts(health: DataFrame) -> DataFrame:
    """Devices per health status."""
    return health.groupBy("health_status").agg(F.count(F.lit(1)).alias("devices"))


def device_counts_since(readings: DataFrame, as_of, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Distinct readings per device with time strictly after ``as_of - window``, no upper bound."""
    cutoff = utc_instant(as_of) - window
    # Repeats are removed on (device, time) first, which spreads a busy device over many
    # tasks; the per-device count is then combined map-side.
    distinct = readings.where(F.col("time") > F.lit(cutoff)).select("device_mac_addr", "time").distinct()
    return distinct.groupBy("device_mac_addr").agg(F.count(F.lit(1)).alias("nb_measurements"))


def with_site(rows: DataFrame, devices: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Attach ``site_ref`` (and ``site_name`` when ``sites`` is given) by exact device match."""
    registry = devices.select(F.col("device_mac_addr").alias("_mac"), "site_ref").dropDuplicates(["_mac"])
    out = rows.join(registry, rows["device_mac_addr"] == registry["_mac"], "left").drop("_mac")
    if sites is not None:
        names = sites.select(F.col("site_ref").alias("_ref"), "site_name").dropDuplicates(["_ref"])
        out = out.join(names, out["site_ref"] == names["_ref"], "left").drop("_ref")
    return out


def ordered_by_device(rows: DataFrame) -> DataFrame:
    """Rows in device order, binary string comparison (upper case before lower case)."""
    return rows.orderBy(F.col("device_mac_addr").asc())


def recent_hourly(readings: DataFrame, as_of, window: dt.timedelta = dt.timedelta(hours=24), unique: bool = False) -> DataFrame:
    """Hourly rows whose bucket started strictly after ``as_of - window``, newest first.

    Older readings lie in no such bucket, so they are left out at the scan.
    """
    cutoff = utc_instant(as_of) - window
    rollup = rollup_hourly(readings.where(F.col("time") > F.lit(cutoff)), unique)
    return rollup.where(F.col("bucket_start") > F.lit(cutoff)).orderBy(F.col("bucket_start").desc())
