"""Table upkeep: day layout, rollup backfill and refresh, and retention.

Rollup tables live beside the series in the store, partitioned by the UTC day of
``bucket_start``.  A refresh rewrites only the days its seven-day window touches and
carries over the buckets of those days that lie outside the window.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.timestamps import utc_day, utc_instant
from fleetlake.operators import messages as M
from fleetlake.operators import rollups as R
from fleetlake.plans import store
from fleetlake.plans.feed_jobs import adding_store, laid_out_store
from fleetlake.plans.ingest import RETAINED, Store, add_accepted, read_series
from fleetlake.plans.inputs import judging_input

ROLLUPS = {
    "sensor_data_semi_hourly": (R.SEMI_HOURLY, False),
    "sensor_data_hourly": (R.HOURLY, True),
}
READING_RETENTION_MONTHS = 12
HEARTBEAT_RETENTION_MONTHS = 6


def months_before(t: dt.datetime, months: int) -> dt.datetime:
    """``t`` minus calendar months, clamped to the last day of the target month."""
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    day = min(t.day, calendar.monthrange(year, month + 1)[1])
    return t.replace(year=year, month=month + 1, day=day)


def _rollup_schema_columns(name: str) -> list[str]:
    return R.HOURLY_COLUMNS if ROLLUPS[name][1] else R.SEMI_HOURLY_COLUMNS


def _rollup_rows(readings: DataFrame, name: str) -> DataFrame:
    width, count_all = ROLLUPS[name]
    rows = R.rollup(readings, width, count_all, unique=True)
    return rows.withColumn(store.DAY, utc_day(F.col("bucket_start")))


def read_rollup(spark: SparkSession, st: Store, name: str) -> DataFrame:
    no_readings = spark.createDataFrame([], store.stored_schema("sensor_data"))
    rows = store.read_days(spark, st.path(name), _rollup_rows(no_readings, name).schema)
    return rows.where(F.col("bucket_start").isNotNull())  # see refresh_rollup


def _kept_readings(readings: DataFrame) -> DataFrame:
    """What rollups need of merged readings, kept for several of them until the caller unpersists it."""
    return readings.select(store.DAY, "time", "device_mac_addr", "temperature", "humidity").persist(StorageLevel.MEMORY_AND_DISK)


def backfill_rollups(spark: SparkSession, st: Store) -> None:
    """Backfill every rollup, see :func:`backfill_rollup`; the stored readings are merged once for all."""
    readings = _kept_readings(read_series(spark, st, "sensor_data"))
    for name in ROLLUPS:
        backfill_rollup(spark, st, name, readings)
    readings.unpersist()


def refresh_rollups(spark: SparkSession, st: Store, as_of) -> None:
    """Refresh every rollup, see :func:`refresh_rollup`; the readings of their windows are merged once for all."""
    starts, ends = zip(*(R.refresh_window(as_of, width) for width, _ in ROLLUPS.values()))
    readings = _kept_readings(store.time_range(read_series(spark, st, "sensor_data"), min(starts), max(ends)))
    for name in ROLLUPS:
        refresh_rollup(spark, st, name, as_of, readings)
    readings.unpersist()


def backfill_rollup(spark: SparkSession, st: Store, name: str, readings: DataFrame | None = None) -> bool:
    """Write rollup ``name`` from all stored readings unless it already exists.

    ``readings`` are the merged readings of the store, if the caller has them at hand.  Returns whether it was written.  Spark marks a finished write, so what an interrupted
    run left behind is written anew.
    """
    if store.exists(spark, f"{st.path(name)}/_SUCCESS"):
        return False
    readings = readings if readings is not None else read_series(spark, st, "sensor_data")
    store.write_days(_rollup_rows(readings, name), st.path(name), ["device_mac_addr", "bucket_start"], whole=True)
    return True


def refresh_rollup(spark: SparkSession, st: Store, name: str, as_of, readings: DataFrame | None = None) -> None:
    """Recompute the buckets of rollup ``name`` starting in the refresh window at ``as_of``.

    Buckets in the window come from the stored readings and vanish when no reading is
    left; the other buckets of the touched days are carried over unchanged.  ``readings`` are
    the merged readings of the window, or more, if the caller has them at hand.
    """
    width, count_all = ROLLUPS[name]
    lo, hi = R.refresh_window(as_of, width)
    if hi <= lo:
        return
    last = hi - dt.timedelta(microseconds=1)
    days = [lo.date() + dt.timedelta(days=i) for i in range((last.date() - lo.date()).days + 1)]
    readings = readings if readings is not None else read_series(spark, st, "sensor_data")
    fresh = R.rollup(store.time_range(readings, lo, hi), width, count_all, unique=True)
    prior = read_rollup(spark, st, name).where(F.col(store.DAY).isin(days))
    kept = prior.where((F.col("bucket_start") < F.lit(lo)) | (F.col("bucket_start") >= F.lit(hi))).drop(store.DAY)
    out = kept.unionByName(fresh).withColumn(store.DAY, utc_day(F.col("bucket_start")))
    # A dynamic overwrite leaves a day without output rows as it was.  A row without a bucket
    # for each window day, which readers pass over, replaces also days whose buckets all vanished.
    empty = spark.createDataFrame([(d,) for d in days], f"{store.DAY} date")
    store.write_days(out.unionByName(empty, allowMissingColumns=True), st.path(name), ["device_mac_addr", "bucket_start"])


def retain(spark: SparkSession, st: Store, series: str, as_of, months: int) -> dt.date:
    """Expire the whole UTC days of a stored series that lie before ``as_of - months``.

    The first day kept is recorded with the store, and :func:`read_series` reads no earlier
    one, also when late messages add to it.  The ``day=`` folders of a table that ``st`` itself
    created are deleted; of any other table they are free to go for whoever owns it.
    """
    first_kept = months_before(utc_instant(as_of), months).date()
    spark.createDataFrame([(first_kept,)], RETAINED).coalesce(1).write.mode("append").parquet(st.path(f"retained/{series}"))
    if series in st.made:
        store.delete_days_before(spark, st.path(series), first_kept)
    return first_kept


def _rollup_result(spark: SparkSession, st: Store, name: str) -> DataFrame:
    return read_rollup(spark, st, name).select(*_rollup_schema_columns(name))


def write_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the stored readings out by UTC day and read them back whole, with ``day``."""
    st = laid_out_store(spark, tables_dir, "write-by-day", ("sensor_data",))
    return read_series(spark, st, "sensor_data").select(
        store.DAY, "time", "device_mac_addr", "temperature", "humidity", "reception_time"
    )


def _range(spark: SparkSession, tables_dir: str, series: str, t_from, t_to) -> DataFrame:
    st = laid_out_store(spark, tables_dir, f"{series}-range", (series,))
    return store.select_series(store.time_range(read_series(spark, st, series), t_from, t_to), series)


def readings_in_range(spark: SparkSession, tables_dir: str, t_from: dt.datetime, t_to: dt.datetime) -> DataFrame:
    """Stored readings with ``t_from <= time < t_to`` read from the day layout."""
    return _range(spark, tables_dir, "sensor_data", t_from, t_to)


def heartbeats_in_range(spark: SparkSession, tables_dir: str, t_from: dt.datetime, t_to: dt.datetime) -> DataFrame:
    """Stored heartbeats with ``t_from <= time < t_to`` read from the day layout."""
    return _range(spark, tables_dir, "device_heartbeats", t_from, t_to)


def retain_readings(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Stored readings left after expiring whole days older than one year before ``as_of``."""
    st = laid_out_store(spark, tables_dir, "retain-readings", ("sensor_data",))
    retain(spark, st, "sensor_data", as_of, READING_RETENTION_MONTHS)
    return store.select_series(read_series(spark, st, "sensor_data"), "sensor_data")


def retain_heartbeats(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Stored heartbeats left after expiring whole days older than six months before ``as_of``."""
    st = laid_out_store(spark, tables_dir, "retain-heartbeats", ("device_heartbeats",))
    retain(spark, st, "device_heartbeats", as_of, HEARTBEAT_RETENTION_MONTHS)
    return store.select_series(read_series(spark, st, "device_heartbeats"), "device_heartbeats")


def _backfill_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    st = adding_store(spark, tables_dir, f"backfill-{name}")
    backfill_rollup(spark, st, name)
    return _rollup_result(spark, st, name)


def backfill_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the 30-minute rollup of all stored readings and read it back."""
    return _backfill_job(spark, tables_dir, "sensor_data_semi_hourly")


def backfill_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the hourly rollup of all stored readings and read it back."""
    return _backfill_job(spark, tables_dir, "sensor_data_hourly")


def _refresh_job(spark: SparkSession, tables_dir: str, name: str, as_of) -> DataFrame:
    st = adding_store(spark, tables_dir, f"refresh-{name}")
    backfill_rollup(spark, st, name)
    judged = M.classify(*judging_input(spark, tables_dir))
    add_accepted(spark, st, "sensor_data", M.accepted_readings(judged))
    refresh_rollup(spark, st, name, as_of)
    return _rollup_result(spark, st, name)


def refresh_30min(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """The 30-minute rollup after merging the feed and refreshing the last seven days."""
    return _refresh_job(spark, tables_dir, "sensor_data_semi_hourly", as_of)


def refresh_hourly(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """The hourly rollup after merging the feed and refreshing the last seven days."""
    return _refresh_job(spark, tables_dir, "sensor_data_hourly", as_of)


def scheduled_upkeep(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Backfill, refresh both rollups at ``as_of``, then expire old readings and heartbeats."""
    st = laid_out_store(spark, tables_dir, "upkeep")
    backfill_rollups(spark, st)
    refresh_rollups(spark, st, as_of)
    retain(spark, st, "sensor_data", as_of, READING_RETENTION_MONTHS)
    retain(spark, st, "device_heartbeats", as_of, HEARTBEAT_RETENTION_MONTHS)
    counts = [
        read_series(spark, st, "sensor_data").select(F.lit("sensor_data").alias("target")),
        read_series(spark, st, "device_heartbeats").select(F.lit("device_heartbeats").alias("target")),
        *[read_rollup(spark, st, name).select(F.lit(name).alias("target")) for name in ROLLUPS],
    ]
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("target").agg(F.count(F.lit(1)).alias("row_count"))


# Reference SQL (DuckDB dialect) for the day layout, range reads and retention.  Instants
# are microseconds since the epoch: midnight UTC of the feed's first arrival, and the one after its last.
FEED_DAYS_US_SQL = """(SELECT first - (((first % 86400000000) + 86400000000) % 86400000000) AS snapshot_us,
          last - (((last % 86400000000) + 86400000000) % 86400000000) + 86400000000 AS feed_end_us
   FROM (SELECT epoch_us(min(received_at)) AS first, epoch_us(max(received_at)) AS last FROM messages))"""

UTC_DAY_SQL = "CAST(make_timestamp(epoch_us(time)) AS DATE)"

WRITE_BY_DAY_SQL = f"""
SELECT DISTINCT {UTC_DAY_SQL} AS day, time, device_mac_addr, temperature, humidity, reception_time
FROM sensor_data
"""


def _range_sql(series: str, columns: str) -> str:
    return f"""
SELECT DISTINCT {columns}
FROM {series}, {FEED_DAYS_US_SQL} AS f
WHERE epoch_us(time) >= f.snapshot_us - 7 * 86400000000 AND epoch_us(time) < f.snapshot_us
"""


def _retain_sql(series: str, columns: str, months: int) -> str:
    return f"""
SELECT DISTINCT {columns}
FROM {series}, {FEED_DAYS_US_SQL} AS f
WHERE {UTC_DAY_SQL} >= CAST(make_timestamp(f.feed_end_us) - INTERVAL {months} MONTH AS DATE)
"""


READING_COLUMNS_SQL = "time, device_mac_addr, temperature, humidity, reception_time"
HEARTBEAT_COLUMNS_SQL = "time, device_mac_addr, rssi, free_heap, uptime, min_heap, ntp_sync, reception_time"
READINGS_IN_RANGE_SQL = _range_sql("sensor_data", READING_COLUMNS_SQL)
HEARTBEATS_IN_RANGE_SQL = _range_sql("device_heartbeats", HEARTBEAT_COLUMNS_SQL)
RETAIN_READINGS_SQL = _retain_sql("sensor_data", READING_COLUMNS_SQL, READING_RETENTION_MONTHS)
RETAIN_HEARTBEATS_SQL = _retain_sql("device_heartbeats", HEARTBEAT_COLUMNS_SQL, HEARTBEAT_RETENTION_MONTHS)
