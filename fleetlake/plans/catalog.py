"""SQL access to the tables and views, and the storage footprint of the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import configure
from fleetlake.operators import rollups as R
from fleetlake.operators import views as V
from fleetlake.plans import store, upkeep
from fleetlake.plans.feed_jobs import adding_store
from fleetlake.plans.ingest import Store, ingest_batch, read_series
from fleetlake.plans.inputs import judging_input, table
from fleetlake.sources.tables import table_path

STORED_TABLES = ["sites", "devices", "sensor_data", "device_heartbeats"]
VIEW_NAMES = ["latest_sensor_readings", "device_health", "sensor_data_semi_hourly", "sensor_data_hourly"]
# The column that tells how recent a table or view is.
NEWEST = {
    "sites": "created_at",
    "devices": "created_at",
    "sensor_data": "time",
    "device_heartbeats": "time",
    "latest_sensor_readings": "time",
    "device_health": "last_heartbeat",
    "sensor_data_semi_hourly": "bucket_start",
    "sensor_data_hourly": "bucket_start",
}
# Units of readable sizes, each 1024 times the previous one.
SIZE_UNITS = ["kB", "MB", "GB", "TB"]


def register_views(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> list[str]:
    """Register the four tables and four views as temporary views; returns their names."""
    configure(spark)
    for name in STORED_TABLES:
        table(spark, tables_dir, name).createOrReplaceTempView(name)
    readings = spark.table("sensor_data")
    V.latest_readings(readings).createOrReplaceTempView("latest_sensor_readings")
    V.device_health(spark.table("device_heartbeats"), as_of).createOrReplaceTempView("device_health")
    R.rollup_30min(readings).createOrReplaceTempView("sensor_data_semi_hourly")
    R.rollup_hourly(readings).createOrReplaceTempView("sensor_data_hourly")
    return STORED_TABLES + VIEW_NAMES


def register_store_views(spark: SparkSession, st: Store, as_of: dt.datetime) -> list[str]:
    """Register the same names over a maintained store; returns the names.

    The series are those merged so far, and the rollups are shown as last refreshed, not
    recomputed.  Nothing is copied.  A view lists its files when it is registered: after a later
    ingest or refresh, ``REFRESH TABLE <name>`` in SQL or :func:`refresh_store_views` shows what is new,
    and registering again also follows a new ``as_of`` or retention.
    """
    configure(spark)
    readings, heartbeats = (store.select_series(read_series(spark, st, s), s) for s in ("sensor_data", "device_heartbeats"))
    views = {name: table(spark, st.tables_dir, name) for name in ("sites", "devices")} | {
        "sensor_data": readings,
        "device_heartbeats": heartbeats,
        "latest_sensor_readings": V.latest_readings(readings),
        "device_health": V.device_health(heartbeats, as_of),
    }
    for name in upkeep.ROLLUPS:
        views[name] = upkeep.read_rollup(spark, st, name).drop(store.DAY)
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)


def refresh_store_views(spark: SparkSession) -> None:
    """Let the registered names show what has been stored since."""
    for name in STORED_TABLES + VIEW_NAMES:
        spark.catalog.refreshTable(name)


def maintained_views(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Rows and newest time under each name over a store with the feed merged and both rollups refreshed."""
    st = adding_store(spark, tables_dir, "maintained-views")
    upkeep.backfill_rollups(spark, st)
    ingest_batch(spark, st, *judging_input(spark, tables_dir))
    upkeep.refresh_rollups(spark, st, as_of)
    counts = [
        f"SELECT '{name}' AS name, count(*) AS row_count, max({NEWEST[name]}) AS newest FROM {name}"
        for name in register_store_views(spark, st, as_of)
    ]
    return spark.sql(" UNION ALL ".join(counts))


def sql_views(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Register every table and view by name and count the rows SQL sees under each."""
    names = register_views(spark, tables_dir, as_of)
    counts = [spark.sql(f"SELECT '{n}' AS name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def pretty_size(size: Column) -> Column:
    """Readable size: below 10240 as bytes, else divided by 1024 (half up) while >= 10240."""
    limit = 10 * 1024
    text = F.concat(size.cast("string"), F.lit(" bytes"))
    value = size
    steps = []
    for unit in SIZE_UNITS:
        value = F.floor((value + F.lit(512)) / F.lit(1024)).cast("long")
        steps.append((value, unit))
    out = F.when(F.abs(size) < limit, text)
    for i, (value, unit) in enumerate(steps):
        label = F.concat(value.cast("string"), F.lit(f" {unit}"))
        if i == len(steps) - 1:
            out = out.otherwise(label)
        else:
            out = out.when(F.abs(value) < limit, label)
    return out


def table_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of the data files of each stored table and of all four, with readable sizes.

    Only the files' listed lengths are used, their content is not read.  Files and folders
    whose names start with ``_`` or ``.`` (commit markers, checksums) are not data.
    """
    configure(spark)
    files = None
    for name in STORED_TABLES:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
        one = listed.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).select(F.lit(name).alias("table_name"), "bytes")
        files = one if files is None else files.unionByName(one)
    total = files.agg(F.sum("bytes").alias("bytes")).select(F.lit("total").alias("table_name"), "bytes")
    return files.unionByName(total).select("table_name", "bytes", pretty_size(F.col("bytes")).alias("pretty"))


# Reference SQL (DuckDB dialect) for the row counts SQL sees under each registered name.
SQL_VIEWS_SQL = """
SELECT 'sites' AS name, count(*) AS row_count FROM sites
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'sensor_data', count(*) FROM sensor_data
UNION ALL SELECT 'device_heartbeats', count(*) FROM device_heartbeats
UNION ALL SELECT 'latest_sensor_readings', count(DISTINCT device_mac_addr) FROM sensor_data
UNION ALL SELECT 'device_health', count(DISTINCT device_mac_addr) FROM device_heartbeats
UNION ALL SELECT 'sensor_data_semi_hourly', count(*) FROM
    (SELECT DISTINCT device_mac_addr, floor(epoch_us(time) / 1800000000) FROM sensor_data)
UNION ALL SELECT 'sensor_data_hourly', count(*) FROM
    (SELECT DISTINCT device_mac_addr, floor(epoch_us(time) / 3600000000) FROM sensor_data)
"""
