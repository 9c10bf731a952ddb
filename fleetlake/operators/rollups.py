"""Fixed-width rollups of readings per device, and their windowed refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import bucket_start, utc_instant

SEMI_HOURLY = 30 * 60
HOURLY = 60 * 60

SEMI_HOURLY_COLUMNS = [
    "device_mac_addr",
    "bucket_start",
    "bucket_end",
    "measurement_count",
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "avg_humidity",
    "min_humidity",
    "max_humidity",
]
HOURLY_COLUMNS = [c for c in SEMI_HOURLY_COLUMNS if c != "measurement_count"] + ["measurement_count"]


def rollup(readings: DataFrame, width_seconds: int, count_all_rows: bool, unique: bool = False) -> DataFrame:
    """Per device and bucket: average, minimum and maximum of both measures and a count.

    ``count_all_rows`` counts every reading; otherwise only readings with a temperature
    are counted.  Identical repeated readings count once.  The readings are shuffled once,
    on (device, bucket); removing repeats and aggregating both reuse that partitioning.  Readings
    known to be ``unique`` per device and time are aggregated before the shuffle.
    """
    width = dt.timedelta(seconds=width_seconds)
    rows = readings.select(
        "device_mac_addr",
        "time",
        "temperature",
        "humidity",
        bucket_start(F.col("time"), width_seconds).alias("bucket_start"),
    )
    if not unique:
        rows = rows.repartition("device_mac_addr", "bucket_start").groupBy("device_mac_addr", "bucket_start", "time").agg(
            F.max("temperature").alias("temperature"), F.max("humidity").alias("humidity")
        )
    count = F.count(F.lit(1)) if count_all_rows else F.count("temperature")
    out = rows.groupBy("device_mac_addr", "bucket_start").agg(
        count.alias("measurement_count"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
    )
    out = out.withColumn("bucket_end", F.col("bucket_start") + F.lit(width))
    return out.select(*(SEMI_HOURLY_COLUMNS if not count_all_rows else HOURLY_COLUMNS))


def rollup_30min(readings: DataFrame, unique: bool = False) -> DataFrame:
    """30-minute buckets; ``measurement_count`` counts readings with a temperature."""
    return rollup(readings, SEMI_HOURLY, count_all_rows=False, unique=unique)


def rollup_hourly(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Hourly buckets; ``measurement_count`` counts all readings."""
    return rollup(readings, HOURLY, count_all_rows=True, unique=unique)


def refresh_window(as_of, width_seconds: int, lookback: dt.timedelta = dt.timedelta(days=7)) -> tuple[dt.datetime, dt.datetime]:
    """Bucket starts ``[lo, hi)`` a refresh at ``as_of`` recomputes.

    ``lo`` is ``as_of - lookback`` rounded up to a bucket boundary and ``hi`` is ``as_of``
    rounded down, so the still-open bucket is left out.
    """
    as_of = utc_instant(as_of)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    width = dt.timedelta(seconds=width_seconds)

    def floor(t: dt.datetime) -> dt.datetime:
        return epoch + ((t - epoch) // width) * width

    start = as_of - lookback
    lo = floor(start)
    if lo < start:
        lo += width
    return lo, floor(as_of)
