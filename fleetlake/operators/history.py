"""What the order of a device's rows tells: outages and restarts.

Rows are compared with the one before them by time.  A device is split by UTC day, and the
last row of each day is handed on to the next, so no task holds a busy device whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.health import WARNING_WITHIN
from fleetlake.functions.timestamps import utc_day, utc_instant

# A clock that was not set yet; it does not tell when the device was up.
BOOT_CLOCK = dt.datetime(1970, 1, 1, 1, 0, 2, tzinfo=dt.timezone.utc)


def with_previous(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``previous``: ``time`` and ``columns`` of the device's preceding row, or null.

    A device has one row at a time.
    """
    own = F.struct("time", *columns)
    by_day = rows.withColumn("day", utc_day(F.col("time")))
    last = by_day.groupBy("device_mac_addr", "day").agg(F.max(own).alias("last"))
    before = F.lag("last").over(Window.partitionBy("device_mac_addr").orderBy("day"))  # one row a day
    edges = last.select("device_mac_addr", "day", before.alias("before"))
    within = F.lag(own).over(Window.partitionBy("device_mac_addr", "day").orderBy("time"))
    found = by_day.withColumn("within", within).join(edges, ["device_mac_addr", "day"])
    return found.select(*rows.columns, F.coalesce("within", "before").alias("previous"))


def offline_periods(heartbeats: DataFrame, as_of) -> DataFrame:
    """When each device was offline: from 30 minutes after a heartbeat until the next one.

    The period after the last heartbeat is open; it counts if it began by ``as_of``.
    """
    rows = heartbeats.where(F.col("time") != F.lit(BOOT_CLOCK)).select("device_mac_addr", "time")
    silent = F.lit(WARNING_WITHIN)
    closed = with_previous(rows, []).where(F.col("time") > F.col("previous.time") + silent)
    last = rows.groupBy("device_mac_addr").agg((F.max("time") + silent).alias("offline_from"))
    return closed.select("device_mac_addr", (F.col("previous.time") + silent).alias("offline_from"), F.col("time").alias("online_again")).unionByName(
        last.where(F.col("offline_from") <= F.lit(utc_instant(as_of))).withColumn("online_again", F.lit(None).cast("timestamp"))
    )


def device_restarts(heartbeats: DataFrame) -> DataFrame:
    """Heartbeats whose uptime began after the one before, with that one's signal and memory.

    An uptime of zero stands for a missing value, and such heartbeats are passed over.
    """
    rows = heartbeats.where((F.col("time") != F.lit(BOOT_CLOCK)) & (F.col("uptime") > 0))
    values = ["rssi", "free_heap", "min_heap"]
    started = F.timestamp_micros(F.unix_micros("time") - F.col("uptime").cast("long") * 1_000_000)
    found = with_previous(rows.select("device_mac_addr", "time", "uptime", *values), values).withColumn("started_at", started)
    return found.where(F.col("started_at") > F.col("previous.time")).select(
        "device_mac_addr", F.col("previous.time").alias("last_seen"), "started_at", F.col("time").alias("seen_again"), *[f"previous.{c}" for c in values]
    )


def out_of_range_periods(readings: DataFrame, low: float, high: float) -> DataFrame:
    """Longest runs of a device's readings with a temperature below ``low`` or above ``high``.

    A run ends with the device's next permitted reading, so that reading's time names the run: the
    runs are plain groups, which combine before their shuffle however long they are.  Readings
    without a temperature and boot-clock ones are passed over.
    """
    known = F.col("temperature").isNotNull() & ~F.isnan("temperature") & (F.col("time") != F.lit(BOOT_CLOCK))
    permitted = F.when(F.col("temperature").between(low, high), F.col("time"))
    rows = readings.where(known).select("device_mac_addr", "time", "temperature", permitted.alias("permitted"), utc_day(F.col("time")).alias("day"))
    days = rows.groupBy("device_mac_addr", "day").agg(F.min("permitted").alias("first"))
    # Counted from the end, so that each minimum grows from the one before.
    following = Window.partitionBy("device_mac_addr").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    edges = days.select("device_mac_addr", "day", F.min("first").over(following).alias("after"))
    ahead = Window.partitionBy("device_mac_addr", "day").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    outside = rows.withColumn("within", F.min("permitted").over(ahead)).where("permitted IS NULL").join(edges, ["device_mac_addr", "day"])
    return (
        outside.groupBy("device_mac_addr", F.coalesce("within", "after").alias("ended"))
        .agg(F.min("time").alias("started"), F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"))
        .select("device_mac_addr", "started", "ended", "readings", "lowest", "highest")
    )


def sensor_bias(hourly: DataFrame, devices: DataFrame, least_devices: int = 3) -> DataFrame:
    """Each sensor's average beside its site's, over the hours in which enough devices of the site sent.

    The site's value in an hour is the median of its devices' averages.  ``hourly`` is an hourly
    rollup; the boot-clock hour and averages that are no finite number are left out.
    """
    boot_hour = BOOT_CLOCK.replace(minute=0, second=0)
    placed = devices.where("site_ref IS NOT NULL").groupBy("device_mac_addr").agg(F.min("site_ref").alias("site_ref"))
    measures = ["temperature", "humidity"]
    finite = [F.when(F.abs(f"avg_{m}") < float("inf"), F.col(f"avg_{m}")).alias(m) for m in measures]  # NaN counts as greater than infinity
    rows = hourly.where(F.col("bucket_start") != F.lit(boot_hour)).select("device_mac_addr", "bucket_start", *finite).join(placed, "device_mac_addr")
    # A window hands each row its site's value, so the rollup is computed once.
    there = Window.partitionBy("site_ref", "bucket_start")
    for m in measures:
        rows = rows.withColumns({f"site_{m}": F.median(m).over(there), f"devices_{m}": F.count(m).over(there)})
    each = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("own"), F.col(f"site_{m}").alias("site"), F.col(f"devices_{m}").alias("devices")) for m in measures]
    compared = rows.select("device_mac_addr", "site_ref", F.inline(F.array(*each))).where(F.col("own").isNotNull() & (F.col("devices") >= least_devices))
    return compared.groupBy("device_mac_addr", "measure", "site_ref").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("own").alias("own_average"), F.avg("site").alias("site_average")
    )
