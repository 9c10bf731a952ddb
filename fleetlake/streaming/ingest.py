"""Stream ingestion from a landing folder of message files.

Every micro-batch appends what it found, and readers pick the winners, so a micro-batch
replayed after a failure changes no result.  Jobs that judge in micro-batches read the registry
anew in each, so devices registered while the stream runs are picked up by the next one; a
failed read fails the micro-batch and the stream resumes from its checkpoint.

The latest row of every device is kept as streaming state, in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import configure, schemas
from fleetlake.operators import messages as M
from fleetlake.operators.merge import as_arrivals
from fleetlake.plans import store
from fleetlake.plans.ingest import Store, ingest_batch, stored_rows
from fleetlake.sources import spread, stream_messages

ACCEPTED = {"sensor_data": M.accepted_readings, "device_heartbeats": M.accepted_heartbeats}


def start_stream(
    rows: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, interval: str | None = None, output_mode: str = "append"
) -> StreamingQuery:
    """Hand every micro-batch of a stream, with its number, to ``each_batch`` until no new file is left.

    With ``interval`` (such as ``"30 seconds"``) keep running instead until the query is stopped,
    and look for new files that often.  Progress is kept in ``checkpoint``; starting again resumes
    after the last committed micro-batch.
    """
    return (
        rows.writeStream.foreachBatch(each_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": interval} if interval else {"availableNow": True}))
        .start()
    )


def run_stream(
    rows: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, interval: str | None = None, output_mode: str = "append"
) -> None:
    """As :func:`start_stream`, but return when the stream has ended."""
    start_stream(rows, each_batch, checkpoint, interval, output_mode).awaitTermination()


def run_stream_ingest(
    spark: SparkSession,
    st: Store,
    landing_dir: str,
    read_devices: Callable[[], DataFrame],
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> None:
    """Ingest every message file in ``landing_dir`` not yet processed into the store, see :func:`run_stream`.

    ``read_devices`` is called once per micro-batch to re-read the registry.
    """
    configure(spark)
    messages = stream_messages(spark, landing_dir, file_glob, max_files_per_trigger)
    run_stream(messages, lambda batch, _: ingest_batch(spark, st, spread(batch), read_devices()), checkpoint, interval)


def latest_rows(rows: DataFrame, series: str) -> DataFrame:
    """The latest row of each device: greatest time, then as messages win over stored rows and each other."""
    values = schemas.SERIES_VALUES[series]
    order = F.struct("time", F.col("seq").isNotNull().alias("sent"), "reception_time", "seq", *values)
    latest = rows.groupBy("device_mac_addr").agg(F.max(order).alias("latest"))
    return latest.select("device_mac_addr", *[f"latest.{c}" for c in ["time", *values, "reception_time", "seq"]])


def run_stream_latest(
    spark: SparkSession,
    st: Store,
    series: str,
    landing_dir: str,
    devices: DataFrame,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> None:
    """Keep the latest row of each device in ``series`` current while messages stream in, see :func:`run_stream`.

    Spark's state store holds one row per device.  Each micro-batch appends the devices whose
    latest row changed to the store's ``latest`` table; :func:`read_latest` reads it.
    """
    configure(spark)
    judged = M.classify(stream_messages(spark, landing_dir, file_glob, max_files_per_trigger), devices)
    changed = latest_rows(as_arrivals(ACCEPTED[series](judged), schemas.SERIES_VALUES[series]), series)
    run_stream(changed, lambda batch, _: batch.write.mode("append").parquet(st.path(f"latest/{series}")), checkpoint, interval, "update")


def read_latest(spark: SparkSession, st: Store, series: str) -> DataFrame:
    """The latest row of each device, from the stored series and what the stream has kept since."""
    rows, path = stored_rows(spark, st, series).drop(store.DAY), st.path(f"latest/{series}")
    if store.exists(spark, path):
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(path))
    return latest_rows(rows, series)
