"""Dashboard jobs over the stored series: latest rows, health, rollups and site views.

Views judged in time take the instant ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import configure
from fleetlake.functions.timestamps import bucket_end, bucket_start
from fleetlake.operators import rollups as R
from fleetlake.operators import views as V
from fleetlake.plans.inputs import table


def _series(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return table(spark, tables_dir, name)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's reading with the greatest event time."""
    return V.latest_readings(_series(spark, tables_dir, "sensor_data"))


def device_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Each device's latest heartbeat with its health status at ``as_of``."""
    heartbeats = _series(spark, tables_dir, "device_heartbeats")
    return V.device_health(heartbeats, as_of)


def health_status(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Health status of every stored heartbeat by its age at ``as_of``."""
    heartbeats = _series(spark, tables_dir, "device_heartbeats")
    return V.heartbeat_status(heartbeats, as_of)


def health_status_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Devices per health status at ``as_of``."""
    return V.health_status_counts(device_health(spark, tables_dir, as_of))


def device_counts_24h(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Distinct readings per device in the 24 hours before ``as_of``, no upper bound."""
    readings = _series(spark, tables_dir, "sensor_data")
    return V.device_counts_since(readings, as_of)


def rollup_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and 30-minute bucket statistics of the stored readings."""
    return R.rollup_30min(_series(spark, tables_dir, "sensor_data"))


def rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and hour statistics of the stored readings."""
    return R.rollup_hourly(_series(spark, tables_dir, "sensor_data"))


def recent_hourly(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Hourly rows whose bucket started in the 24 hours before ``as_of``, newest first."""
    return V.recent_hourly(_series(spark, tables_dir, "sensor_data"), as_of)


def time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-minute and hourly bucket bounds of every distinct stored reading."""
    readings = _series(spark, tables_dir, "sensor_data").select("device_mac_addr", "time").dropDuplicates()
    t = F.col("time")
    return readings.select(
        "device_mac_addr",
        "time",
        bucket_start(t, R.SEMI_HOURLY).alias("start_30min"),
        bucket_end(t, R.SEMI_HOURLY).alias("end_30min"),
        bucket_start(t, R.HOURLY).alias("start_hour"),
        bucket_end(t, R.HOURLY).alias("end_hour"),
    )


def ordered_rollup_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-minute rollup, newest bucket first, then device."""
    return rollup_30min(spark, tables_dir).orderBy(F.col("bucket_start").desc(), F.col("device_mac_addr").asc())


def ordered_rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly rollup, newest bucket first, then device."""
    return rollup_hourly(spark, tables_dir).orderBy(F.col("bucket_start").desc(), F.col("device_mac_addr").asc())


def ordered_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest readings in device order."""
    return V.ordered_by_device(latest_readings(spark, tables_dir))


def ordered_device_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Device health in device order."""
    return V.ordered_by_device(device_health(spark, tables_dir, as_of))


def latest_readings_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest reading with its site reference and name."""
    latest = latest_readings(spark, tables_dir)
    sited = V.with_site(latest, table(spark, tables_dir, "devices"), table(spark, tables_dir, "sites"))
    return sited.select("site_ref", "site_name", "device_mac_addr", "time", "temperature", "humidity")


def device_health_by_site(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Devices per site and health status."""
    health = V.with_site(device_health(spark, tables_dir, as_of), table(spark, tables_dir, "devices"))
    return health.groupBy("site_ref", "health_status").agg(F.count(F.lit(1)).alias("devices"))


def attach_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site of every distinct stored heartbeat's device, with its display label."""
    heartbeats = _series(spark, tables_dir, "device_heartbeats").select("device_mac_addr", "time").dropDuplicates()
    sited = V.with_site(heartbeats, table(spark, tables_dir, "devices"))
    return sited.select(
        "device_mac_addr", "time", "site_ref", F.coalesce(F.col("site_ref"), F.lit("UNKNOWN")).alias("site_label")
    )


# Reference SQL (DuckDB dialect, tables registered under their names) stating what the
# jobs above return.  Instants are in microseconds since the epoch; the snapshot instant
# is midnight UTC of the feed's first arrival.
SNAPSHOT_US_SQL = """(SELECT m - (((m % 86400000000) + 86400000000) % 86400000000)
   FROM (SELECT epoch_us(min(received_at)) AS m FROM messages))"""

DISTINCT_READINGS_SQL = """(SELECT DISTINCT time, device_mac_addr, temperature, humidity, reception_time
   FROM sensor_data)"""

DISTINCT_HEARTBEATS_SQL = """(SELECT DISTINCT time, device_mac_addr, rssi, free_heap, uptime, min_heap, ntp_sync,
          reception_time FROM device_heartbeats)"""

LATEST_READINGS_SQL = f"""
SELECT device_mac_addr, time, temperature, humidity, reception_time
FROM (SELECT *, row_number() OVER (PARTITION BY device_mac_addr ORDER BY time DESC) AS rn
      FROM {DISTINCT_READINGS_SQL})
WHERE rn = 1
"""

DEVICE_HEALTH_SQL = f"""
SELECT device_mac_addr, time AS last_heartbeat, rssi, free_heap, uptime, min_heap, ntp_sync,
       CASE WHEN epoch_us(time) > {SNAPSHOT_US_SQL} - 300000000 THEN 'online'
            WHEN epoch_us(time) > {SNAPSHOT_US_SQL} - 1800000000 THEN 'warning'
            ELSE 'offline' END AS health_status
FROM (SELECT *, row_number() OVER (PARTITION BY device_mac_addr ORDER BY time DESC) AS rn
      FROM {DISTINCT_HEARTBEATS_SQL})
WHERE rn = 1
"""

HEALTH_STATUS_SQL = f"""
SELECT DISTINCT device_mac_addr, time,
       CASE WHEN epoch_us(time) > {SNAPSHOT_US_SQL} - 300000000 THEN 'online'
            WHEN epoch_us(time) > {SNAPSHOT_US_SQL} - 1800000000 THEN 'warning'
            ELSE 'offline' END AS health_status
FROM device_heartbeats
"""

HEALTH_STATUS_COUNTS_SQL = f"""
SELECT health_status, count(*) AS devices FROM ({DEVICE_HEALTH_SQL}) GROUP BY health_status
"""

DEVICE_COUNTS_24H_SQL = f"""
SELECT device_mac_addr, count(DISTINCT time) AS nb_measurements
FROM sensor_data
WHERE epoch_us(time) > {SNAPSHOT_US_SQL} - 86400000000
GROUP BY device_mac_addr
"""


def _rollup_sql(width_seconds: int, count_expr: str, count_last: bool) -> str:
    count = f"{count_expr} AS measurement_count"
    stats = """avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity"""
    body = f"{stats}, {count}" if count_last else f"{count}, {stats}"
    return f"""
SELECT device_mac_addr, to_timestamp(b * {width_seconds}) AS bucket_start,
       to_timestamp((b + 1) * {width_seconds}) AS bucket_end, {body}
FROM (SELECT *, CAST(floor(epoch_us(time) / {width_seconds * 1_000_000}) AS BIGINT) AS b
      FROM {DISTINCT_READINGS_SQL})
GROUP BY device_mac_addr, b
"""


ROLLUP_30MIN_SQL = _rollup_sql(30 * 60, "count(temperature)", count_last=False)
ROLLUP_HOURLY_SQL = _rollup_sql(60 * 60, "count(*)", count_last=True)

RECENT_HOURLY_SQL = f"""
SELECT * FROM ({ROLLUP_HOURLY_SQL})
WHERE epoch_us(bucket_start) > {SNAPSHOT_US_SQL} - 86400000000
ORDER BY bucket_start DESC
"""

TIME_BUCKET_SQL = """
SELECT DISTINCT device_mac_addr, time,
       to_timestamp(floor(epoch_us(time) / 1800000000) * 1800) AS start_30min,
       to_timestamp((floor(epoch_us(time) / 1800000000) + 1) * 1800) AS end_30min,
       to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS start_hour,
       to_timestamp((floor(epoch_us(time) / 3600000000) + 1) * 3600) AS end_hour
FROM sensor_data
"""

LATEST_READINGS_BY_SITE_SQL = f"""
SELECT d.site_ref, s.site_name, l.device_mac_addr, l.time, l.temperature, l.humidity
FROM ({LATEST_READINGS_SQL}) l
LEFT JOIN (SELECT DISTINCT device_mac_addr, site_ref FROM devices) d USING (device_mac_addr)
LEFT JOIN (SELECT site_ref, any_value(site_name) AS site_name FROM sites GROUP BY site_ref) s
       ON s.site_ref = d.site_ref
"""

DEVICE_HEALTH_BY_SITE_SQL = f"""
SELECT d.site_ref, h.health_status, count(*) AS devices
FROM ({DEVICE_HEALTH_SQL}) h
LEFT JOIN (SELECT DISTINCT device_mac_addr, site_ref FROM devices) d USING (device_mac_addr)
GROUP BY d.site_ref, h.health_status
"""

ATTACH_SITE_SQL = """
SELECT h.device_mac_addr, h.time, d.site_ref, coalesce(d.site_ref, 'UNKNOWN') AS site_label
FROM (SELECT DISTINCT device_mac_addr, time FROM device_heartbeats) h
LEFT JOIN (SELECT DISTINCT device_mac_addr, site_ref FROM devices) d USING (device_mac_addr)
"""
