"""A status board of the whole fleet that a running ingest keeps current.

The board holds the latest row of each device and series.  It starts from the stored series, and
every micro-batch adds the latest rows among its own, so looking at it never reads the history.
Rows are only added and the latest one counts, so a micro-batch that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import configure, schemas
from fleetlake.functions.health import health_status
from fleetlake.functions.timestamps import utc_instant
from fleetlake.operators.merge import as_arrivals
from fleetlake.plans import store
from fleetlake.plans.ingest import Store, add_both, add_rejects, judge_batch, stored_rows
from fleetlake.sources import spread, stream_messages
from fleetlake.streaming.ingest import ACCEPTED, latest_rows, start_stream


def _add_latest(st: Store, series: str, rows: DataFrame) -> None:
    latest_rows(rows, series).write.mode("append").parquet(st.path(f"board/{series}"))


def _board(spark: SparkSession, st: Store, series: str) -> DataFrame:
    schema = store.stored_schema(series)
    rows = spark.read.schema(schema[:-1]).parquet(st.path(f"board/{series}"))
    return latest_rows(rows, series)


def start_monitor(
    spark: SparkSession,
    st: Store,
    landing_dir: str,
    read_devices: Callable[[], DataFrame],
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Ingest message files as they land and keep the board current, until the returned query is stopped.

    Both series and the quarantine are written as by a batch ingest.  ``read_devices`` is called
    once per micro-batch.  Starting again with the same ``checkpoint`` resumes where it stopped.
    """
    configure(spark)
    for series in ACCEPTED:
        _add_latest(st, series, stored_rows(spark, st, series))

    def each_batch(batch: DataFrame, _: int) -> None:
        judged = judge_batch(spark, st, spread(batch), read_devices())
        add_both(spark, st, judged)
        for series, accepted in ACCEPTED.items():
            _add_latest(st, series, as_arrivals(accepted(judged), schemas.SERIES_VALUES[series]))
        add_rejects(st, judged)  # last: a repeated micro-batch passes over what is in there
        judged.unpersist()

    return start_stream(stream_messages(spark, landing_dir, file_glob, max_files_per_trigger), each_batch, checkpoint, interval)


def fleet_status(spark: SparkSession, st: Store, devices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every registered device with its site, latest reading, last heartbeat and health at ``as_of``.

    Devices that never sent have nulls there.
    """
    readings = _board(spark, st, "sensor_data").select("device_mac_addr", F.col("time").alias("last_reading"), "temperature", "humidity")
    beats = _board(spark, st, "device_heartbeats").select(
        "device_mac_addr", F.col("time").alias("last_heartbeat"), health_status(F.col("time"), utc_instant(as_of)).alias("health_status")
    )
    board = devices.select("id", "device_mac_addr", "site_ref").join(readings, "device_mac_addr", "left").join(beats, "device_mac_addr", "left")
    return board.select("id", "device_mac_addr", "site_ref", "last_reading", "temperature", "humidity", "last_heartbeat", "health_status")
