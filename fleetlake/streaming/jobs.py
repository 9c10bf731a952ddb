"""Packaged stream jobs: read a landed feed as a stream and report the kept tables.

Each job adds to the given series in a store under the shared job folder, streams the folder's
``messages`` file(s) until no new file is left, and reads the result back.  It maintains only
the tables that its result needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.health import health_status
from fleetlake.functions.timestamps import utc_instant
from fleetlake.operators import messages as M
from fleetlake.operators import views as V
from fleetlake.plans import store
from fleetlake.plans.feed_jobs import adding_store
from fleetlake.plans.ingest import add_outcomes, add_rejects, read_outcomes, read_rejects, store_counts
from fleetlake.plans.inputs import table
from fleetlake.sources import spread, stream_messages
from fleetlake.sources.tables import table_path
from fleetlake.streaming import monitor
from fleetlake.streaming.ingest import read_latest, run_stream, run_stream_ingest, run_stream_latest

MESSAGE_FILES = "messages.parquet"
# Reasons decided before the registry is consulted.
_BEFORE_REGISTRY = ["bad_topic", "unsupported_type", "bad_json", "id_mismatch", "missing_field", "bad_measure"]


def _landing(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Where the message files are: a ``messages.parquet`` folder of files, or that one file."""
    path = table_path(tables_dir, "messages")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    return tables_dir, MESSAGE_FILES


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both series and distinct rejects after streaming the whole feed."""
    st = adding_store(spark, tables_dir, "stream-ingest")
    landing, glob = _landing(spark, tables_dir)
    run_stream_ingest(spark, st, landing, lambda: table(spark, tables_dir, "devices"), st.path("_checkpoint"), glob)
    return store_counts(spark, st)


def fleet_monitor(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """The status board at ``as_of``, from a monitor that is stopped once it has taken in the whole feed."""
    st = adding_store(spark, tables_dir, "fleet-monitor")
    landing, glob = _landing(spark, tables_dir)
    query = monitor.start_monitor(spark, st, landing, lambda: table(spark, tables_dir, "devices"), st.path("_checkpoint"), glob)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return monitor.fleet_status(spark, st, table(spark, tables_dir, "devices"), as_of)


def _streamed_latest(spark: SparkSession, tables_dir: str, series: str) -> DataFrame:
    st = adding_store(spark, tables_dir, f"stream-latest-{series}")
    landing, glob = _landing(spark, tables_dir)
    run_stream_latest(spark, st, series, landing, table(spark, tables_dir, "devices"), st.path("_checkpoint"), glob)
    return read_latest(spark, st, series)


def stream_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest reading, kept current by the stream."""
    return _streamed_latest(spark, tables_dir, "sensor_data").select(*V.READING_COLUMNS)


def stream_device_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Device health at ``as_of`` from the latest heartbeats kept current by the stream."""
    latest = _streamed_latest(spark, tables_dir, "device_heartbeats").withColumnRenamed("time", "last_heartbeat")
    return latest.withColumn("health_status", health_status(F.col("last_heartbeat"), utc_instant(as_of))).select(*V.HEALTH_COLUMNS)


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined messages after streaming the whole feed, each ``seq`` once."""
    st = adding_store(spark, tables_dir, "stream-rejects")
    messages = stream_messages(spark, *_landing(spark, tables_dir))
    run_stream(messages, lambda batch, _: add_rejects(st, M.classify(spread(batch), table(spark, tables_dir, "devices"))), st.path("_checkpoint"))
    return read_rejects(spark, st).drop(store.DAY)


def stream_registry_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry decisions of a stream that sees each device from its registration time on."""
    st = adding_store(spark, tables_dir, "stream-registry")

    def each_batch(batch: DataFrame, _: int) -> None:
        add_outcomes(st, M.classify(spread(batch), table(spark, tables_dir, "devices"), registry_by_arrival=True))

    run_stream(stream_messages(spark, *_landing(spark, tables_dir)), each_batch, st.path("_checkpoint"))
    outcomes = read_outcomes(spark, st).where(~F.col("outcome").isin(*_BEFORE_REGISTRY))
    return outcomes.select("seq", "device_mac_addr", "received_at", "registered")
