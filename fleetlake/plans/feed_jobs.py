"""Jobs that merge the landed feed into the stored series.

``batch_ingest`` and the upsert jobs add to the given series in a store under the shared job
folder and read it back.  The ``messages_to_*`` jobs answer dashboard questions over the merged series
without writing anything: the merge is planned as part of the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import configure, job_workspace
from fleetlake.functions.timestamps import utc_day
from fleetlake.operators import messages as M
from fleetlake.operators import rollups as R
from fleetlake.operators import views as V
from fleetlake.operators.merge import last_write_wins as collapse_arrivals
from fleetlake.operators.merge import merge_series
from fleetlake.plans import store
from fleetlake.plans.ingest import (
    Store,
    add_accepted,
    add_rejects,
    add_rows,
    ingest_batch,
    read_rejects,
    read_replayed,
    read_series,
    replay_unknown,
    store_counts,
)
from fleetlake.plans.inputs import judging_input, table
from fleetlake.schemas import HEARTBEAT_VALUES, READING_VALUES


def judged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message of ``tables_dir`` judged against its registry."""
    configure(spark)
    return M.classify(*judging_input(spark, tables_dir))


def merged_readings(spark: SparkSession, tables_dir: str, judged: DataFrame | None = None) -> DataFrame:
    """Stored readings with the feed's accepted readings merged in (planned, not written)."""
    judged = judged if judged is not None else judged_feed(spark, tables_dir)
    return merge_series(table(spark, tables_dir, "sensor_data"), M.accepted_readings(judged), READING_VALUES)


def merged_heartbeats(spark: SparkSession, tables_dir: str, judged: DataFrame | None = None) -> DataFrame:
    """Stored heartbeats with the feed's accepted heartbeats merged in (planned, not written)."""
    judged = judged if judged is not None else judged_feed(spark, tables_dir)
    return merge_series(table(spark, tables_dir, "device_heartbeats"), M.accepted_heartbeats(judged), HEARTBEAT_VALUES)


def adding_store(spark: SparkSession, tables_dir: str, name: str) -> Store:
    """A fresh store under the shared job folder that adds to the series of ``tables_dir``."""
    configure(spark)
    return Store(job_workspace(spark, name), tables_dir)


def laid_out_store(
    spark: SparkSession, tables_dir: str, name: str, series: tuple[str, ...] = ("sensor_data", "device_heartbeats")
) -> Store:
    """A fresh store under the shared job folder holding the series of ``tables_dir`` by day."""
    configure(spark)
    st = Store(job_workspace(spark, name))
    for one in series:
        add_rows(spark, st, one, table(spark, tables_dir, one))
    return st


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed feed into a store and report its row counts per table."""
    st = adding_store(spark, tables_dir, "batch-ingest")
    ingest_batch(spark, st, *judging_input(spark, tables_dir))
    return store_counts(spark, st)


def replay_unknown_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of messages that came before their device was registered, once judged again.

    The feed is ingested with each device known from its registration on; then the messages
    of unknown devices are judged with the whole registry.
    """
    st = adding_store(spark, tables_dir, "replay-unknown")
    messages, devices = judging_input(spark, tables_dir)
    ingest_batch(spark, st, messages, devices, registry_by_arrival=True)
    replay_unknown(spark, st, devices)
    return read_replayed(spark, st)


def upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings after merging the feed's readings, which only adds files to touched days."""
    st = adding_store(spark, tables_dir, "upsert-readings")
    add_accepted(spark, st, "sensor_data", M.accepted_readings(judged_feed(spark, tables_dir)))
    return store.select_series(read_series(spark, st, "sensor_data"), "sensor_data")


def upsert_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored heartbeats after merging the feed's heartbeats, which only adds files to touched days."""
    st = adding_store(spark, tables_dir, "upsert-heartbeats")
    add_accepted(spark, st, "device_heartbeats", M.accepted_heartbeats(judged_feed(spark, tables_dir)))
    return store.select_series(read_series(spark, st, "device_heartbeats"), "device_heartbeats")


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rejected envelopes with their first failing reason and read them back."""
    st = adding_store(spark, tables_dir, "rejects")
    add_rejects(st, judged_feed(spark, tables_dir))
    return read_rejects(spark, st).drop(store.DAY)


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and message type."""
    judged = judged_feed(spark, tables_dir).where(F.col("reason").isNotNull())
    distinct = judged.select("seq", "reason", "message_type").dropDuplicates(["seq"])
    return distinct.groupBy("reason", "message_type").agg(F.count(F.lit(1)).alias("messages"))


def message_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message once: accepted, accepted but superseded, or its reject reason."""
    return _outcomes(spark, tables_dir).drop("received_at")


def message_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, superseded and rejected messages per UTC arrival day and message type."""
    accepted, superseded = F.col("outcome") == "accepted", F.coalesce("superseded", F.lit(False))
    return (
        _outcomes(spark, tables_dir)
        .groupBy(utc_day(F.col("received_at")).alias("day"), "message_type")
        .agg(
            F.count_if(accepted & ~superseded).alias("accepted"),
            F.count_if(accepted & superseded).alias("superseded"),
            F.count_if(~accepted).alias("rejected"),
        )
    )


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every landed message, with its arrival time.

    The winner of each merged key is the latest accepted arrival for that key; readings
    and heartbeats are separate series and never supersede each other.  Winners are found by
    an aggregation that combines before its shuffle and joined back by ``seq``, so a key that
    many messages share is never gathered in one task.
    """
    path = f"{job_workspace(spark, 'outcomes')}/judged"
    judged = judged_feed(spark, tables_dir).select("seq", "received_at", "message_type", "reason", "branch", "device_mac_addr", "time")
    judged.write.parquet(path)  # judged once, read twice
    judged = spark.read.schema(judged.schema).parquet(path)
    accepted = F.col("reason").isNull()
    last = F.max(F.struct("received_at", "seq")).alias("last")
    winners = judged.where(accepted).groupBy("branch", "device_mac_addr", "time").agg(last)
    winners = winners.select(F.col("last.seq").alias("seq"), F.lit(True).alias("won"))
    return judged.dropDuplicates(["seq"]).join(winners, "seq", "left").select(
        "seq",
        "message_type",
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
        F.when(accepted, F.col("won").isNull()).alias("superseded"),
        "received_at",
    )


def stamp_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reception time of every stored key the feed touched: the winning message's arrival."""
    judged = judged_feed(spark, tables_dir)
    readings = collapse_arrivals(M.accepted_readings(judged), READING_VALUES)
    heartbeats = collapse_arrivals(M.accepted_heartbeats(judged), HEARTBEAT_VALUES)
    cols = ["device_mac_addr", "time", "reception_time"]
    return readings.select(F.lit("sensor_data").alias("series"), *cols).unionByName(
        heartbeats.select(F.lit("device_heartbeats").alias("series"), *cols)
    )


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's accepted readings with repeated keys collapsed to the last arrival."""
    return collapse_arrivals(M.accepted_readings(judged_feed(spark, tables_dir)), READING_VALUES)


def messages_to_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest reading after the feed is merged into the stored readings."""
    return V.latest_readings(merged_readings(spark, tables_dir))


def messages_to_device_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Device health at ``as_of`` after the feed's heartbeats are merged in."""
    return V.device_health(merged_heartbeats(spark, tables_dir), as_of)


def messages_to_rollup_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full 30-minute rollup of all readings after the feed is merged in."""
    return R.rollup_30min(merged_readings(spark, tables_dir), unique=True)


def messages_to_rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full hourly rollup of all readings after the feed is merged in."""
    return R.rollup_hourly(merged_readings(spark, tables_dir), unique=True)


def messages_to_counts_24h(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """Readings per device in the 24 hours before ``as_of`` after the feed is merged in."""
    return V.device_counts_since(merged_readings(spark, tables_dir), as_of)


def ingest_to_recent_hourly(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """From raw messages to hourly statistics of the 24 hours before ``as_of``, newest first."""
    return V.recent_hourly(merged_readings(spark, tables_dir), as_of, unique=True)
