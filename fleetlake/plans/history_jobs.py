"""Jobs over the whole history of the merged series: outages, late data and what rollups miss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import bucket_start, utc_instant
from fleetlake.operators import history as H
from fleetlake.operators import messages as M
from fleetlake.operators import rollups as R
from fleetlake.operators.merge import winners
from fleetlake.operators.views import with_site
from fleetlake.plans.feed_jobs import adding_store, judged_feed, merged_heartbeats, merged_readings
from fleetlake.plans.ingest import add_accepted, stored_rows
from fleetlake.plans.inputs import table
from fleetlake.schemas import READING_VALUES

WINDOW = dt.timedelta(days=7)
REFRESH_EVERY = dt.timedelta(minutes=5)


def offline_periods(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """When each device was offline over its whole history, after the feed is merged in."""
    return H.offline_periods(merged_heartbeats(spark, tables_dir), as_of)


def device_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restart that uptime counters reveal, with the device's state just before."""
    return H.device_restarts(merged_heartbeats(spark, tables_dir))


def out_of_range_periods(spark: SparkSession, tables_dir: str, low: float, high: float) -> DataFrame:
    """When each sensor's temperature was outside ``low`` to ``high``, with the device's site."""
    periods = with_site(H.out_of_range_periods(merged_readings(spark, tables_dir), low, high), table(spark, tables_dir, "devices"))
    return periods.select("device_mac_addr", "site_ref", "started", "ended", "readings", "lowest", "highest")


def sensor_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor compared with the others at its site, hour by hour, after the feed is merged in."""
    hourly = R.rollup_hourly(merged_readings(spark, tables_dir), unique=True)
    return H.sensor_bias(hourly, table(spark, tables_dir, "devices"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the merged readings that arrived too late for any rollup refresh."""
    lag = F.unix_micros("reception_time") - F.unix_micros("time")
    late = merged_readings(spark, tables_dir).where(lag > int(WINDOW.total_seconds()) * 1_000_000)
    return late.groupBy("device_mac_addr").agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.min("time").alias("earliest_time"),
        F.max("time").alias("latest_time"),
        F.floor(F.max(lag) / 1_000_000).cast("long").alias("longest_lag_seconds"),
    )


def _address(text: Column) -> Column:
    """The twelve hexadecimal digits that a text spells, in upper case; null for any other text."""
    digits = F.upper(F.regexp_replace(text, "[^0-9A-Fa-f]", ""))
    return F.when(F.length(digits) == 12, digits)


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that send but are not registered, and the entry that spells their address differently."""
    unknown = judged_feed(spark, tables_dir).where(F.col("reason") == "unknown_device")
    senders = unknown.groupBy("device_mac_addr", "seq").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    senders = senders.groupBy("device_mac_addr").agg(
        F.count(F.lit(1)).alias("messages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    entries = table(spark, tables_dir, "devices").select(_address(F.col("device_mac_addr")).alias("address"), F.col("device_mac_addr").alias("entry"))
    entries = entries.where("address IS NOT NULL").groupBy("address").agg(F.min("entry").alias("registered_as"))
    found = senders.withColumn("address", _address(F.col("device_mac_addr"))).join(entries, "address", "left")
    return found.select("device_mac_addr", "messages", "first_seen", "last_seen", "registered_as")


def rollup_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """30-minute buckets whose stored rollup differs from a full recompute after the scheduled refreshes.

    A bucket that has ended is last refreshed when it leaves the seven-day window, or at the
    last refresh by ``as_of``, and holds what had arrived by then; an open one is not refreshed.
    So the refreshes need not be replayed: only buckets with later arrivals are computed, once
    with all their rows and once with those in time.
    """
    st = adding_store(spark, tables_dir, "rollup-drift")
    add_accepted(spark, st, "sensor_data", M.accepted_readings(judged_feed(spark, tables_dir)))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    last_run = F.lit(epoch + (utc_instant(as_of) - epoch) // REFRESH_EVERY * REFRESH_EVERY)

    start, key = bucket_start(F.col("time"), R.SEMI_HOURLY), ["device_mac_addr", "bucket_start"]
    rows = stored_rows(spark, st, "sensor_data").withColumn("bucket_start", start)
    ended = F.col("bucket_start") + F.lit(dt.timedelta(seconds=R.SEMI_HOURLY)) <= last_run
    refreshed = F.least(last_run, F.col("bucket_start") + F.lit(WINDOW))
    rows = rows.withColumn("in_time", F.col("seq").isNull() | (ended & (F.col("reception_time") <= refreshed)))
    late = rows.where(~F.col("in_time")).select(*key).distinct()
    rows = rows.join(late, key, "left_semi")

    full, kept = (R.rollup_30min(winners(x, READING_VALUES), unique=True) for x in (rows, rows.where("in_time")))
    arrivals = rows.where("seq IS NOT NULL").groupBy(*key).agg(F.max("reception_time").alias("last_arrival"))
    both = full.alias("f").join(kept.alias("s"), key, "left").join(arrivals, key)

    def same(name: str) -> Column:
        a, b = F.col(f"f.{name}"), F.col(f"s.{name}")
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)) if name.startswith("avg") else F.lit(False)
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    values = [c for c in R.SEMI_HOURLY_COLUMNS if c not in (*key, "bucket_end")]
    alike = F.col("s.measurement_count").isNotNull()
    for name in values:
        alike &= same(name)
    return both.where(~alike).select(
        *key,
        *[F.col(f"{side}.{c}").alias(f"{name}_{c.removeprefix('measurement_')}")
          for c in ("measurement_count", "avg_temperature", "avg_humidity") for side, name in (("s", "stored"), ("f", "full"))],
        "last_arrival",
    )
