"""Batch ingestion: judge a batch of landed messages and add it to the store.

The store is a folder holding day-partitioned tables:

* ``sensor_data`` and ``device_heartbeats``, partitioned by the UTC day of ``time``;
* ``rejects``, the quarantined envelopes with their reason, partitioned by arrival day;
* ``replayed``, what became of rejects that were judged again, partitioned likewise.

Series are merged on reading: a batch appends its accepted rows, and :func:`read_series`
picks the winner of each device and time.  A batch that stopped half-way or runs again adds
rows that lose or tie, so it changes no result, and nothing stored is ever rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fleetlake import schemas
from fleetlake.functions.timestamps import utc_day
from fleetlake.operators import messages as M
from fleetlake.operators.merge import as_arrivals, winners
from fleetlake.plans import store
from fleetlake.sources import read_table

# The first days kept by retention runs over a series; the latest day holds.
RETAINED = "first_kept date"
ACCEPTED, UNKNOWN = "accepted", "unknown_device"
SERIES_KEYS = ["device_mac_addr", "time"]
REJECTS_SCHEMA = StructType([*schemas.MESSAGES.fields, StructField("reason", StringType()), StructField(store.DAY, DateType())])
REPLAYED_SCHEMA = StructType(
    [
        StructField("seq", schemas.MESSAGES["seq"].dataType),
        StructField("device_mac_addr", StringType()),
        StructField("outcome", StringType()),
        StructField(store.DAY, DateType()),
    ]
)
OUTCOMES_SCHEMA = StructType(
    [
        StructField("seq", schemas.MESSAGES["seq"].dataType),
        StructField("received_at", schemas.MESSAGES["received_at"].dataType),
        StructField("message_type", StringType()),
        StructField("device_mac_addr", StringType()),
        StructField("registered", schemas.DEVICE_HEARTBEATS["ntp_sync"].dataType),
        StructField("outcome", StringType()),
        StructField(store.DAY, DateType()),
    ]
)


@dataclass(frozen=True)
class Store:
    """Locations of the stored tables under one root folder.

    With ``tables_dir`` the store adds to the series in that folder of tables, which are read
    where they stand.  ``made`` lists the tables that this object created.
    """

    root: str
    tables_dir: str | None = None
    made: set[str] = field(default_factory=set, compare=False)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def first_kept_day(spark: SparkSession, st: Store, series: str):
    """The first day that retention has left of a series, or None."""
    retained = st.path(f"retained/{series}")
    return spark.read.schema(RETAINED).parquet(retained).agg(F.max("first_kept")).first()[0] if store.exists(spark, retained) else None


def stored_rows(spark: SparkSession, st: Store, series: str) -> DataFrame:
    """All rows of a stored series as they were added, with ``seq`` and ``day``; expired days are not read."""
    rows = store.read_days(spark, st.path(series), store.stored_schema(series))
    if st.tables_dir:
        given = store.with_day(read_table(spark, st.tables_dir, series).withColumn("seq", F.lit(None).cast("long")))
        rows = given.unionByName(rows)
    first_kept = first_kept_day(spark, st, series)
    return rows.where(F.col(store.DAY) >= F.lit(first_kept)) if first_kept else rows


def read_series(spark: SparkSession, st: Store, series: str) -> DataFrame:
    """A stored series, one row per device and time, with the ``seq`` of its message and ``day``."""
    return winners(stored_rows(spark, st, series), schemas.SERIES_VALUES[series], (store.DAY,))


def add_rows(spark: SparkSession, st: Store, series: str, rows: DataFrame) -> None:
    """Add rows to a stored series; ``seq`` is null for rows that came without a message."""
    if not store.exists(spark, st.path(series)):
        st.made.add(series)
    if "seq" not in rows.columns:
        rows = rows.withColumn("seq", F.lit(None).cast("long"))
    store.append_days(store.with_day(rows), st.path(series), SERIES_KEYS)


def add_accepted(spark: SparkSession, st: Store, series: str, accepted: DataFrame) -> None:
    """Add accepted messages to a stored series."""
    add_rows(spark, st, series, as_arrivals(accepted, schemas.SERIES_VALUES[series]))


def _first_rejects(spark: SparkSession, st: Store) -> DataFrame:
    """Every rejected envelope with the reason it was first rejected for."""
    return store.read_days(spark, st.path("rejects"), REJECTS_SCHEMA)


def read_rejects(spark: SparkSession, st: Store) -> DataFrame:
    """The quarantine, each ``seq`` once: without recovered messages, and with the reason that holds now."""
    rejects = _first_rejects(spark, st).dropDuplicates(["seq"])
    if not store.exists(spark, st.path("replayed")):
        return rejects
    again = read_replayed(spark, st).select("seq", "outcome")
    reason = F.coalesce("outcome", "reason").alias("reason")
    columns = [reason if c == "reason" else F.col(c) for c in rejects.columns]
    return rejects.join(again, "seq", "left").select(*columns).where(F.col("reason") != ACCEPTED)


def read_replayed(spark: SparkSession, st: Store) -> DataFrame:
    """``seq``, ``device_mac_addr`` and ``outcome`` of every reject that was judged again.

    The outcome is final once the device is known, so it outranks ``unknown_device``.
    """
    rows = store.read_days(spark, st.path("replayed"), REPLAYED_SCHEMA)
    best = F.max(F.struct((F.col("outcome") != UNKNOWN).alias("known"), "outcome", "device_mac_addr")).alias("best")
    return rows.groupBy("seq").agg(best).select("seq", "best.device_mac_addr", "best.outcome")


def without_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """``rows`` whose ``seq`` is not in ``seen``, a table kept by arrival day.

    A redelivered envelope is identical to the first copy, arrival time included, so only
    the days from the first to the last arrival among ``rows`` are read.
    """
    first, last = rows.agg(F.min(utc_day(F.col("received_at"))), F.max(utc_day(F.col("received_at")))).first()
    if first is None:
        return rows
    return rows.join(seen.where(F.col(store.DAY).between(F.lit(first), F.lit(last))).select("seq"), "seq", "left_anti").select(*rows.columns)


def add_rejects(st: Store, judged: DataFrame) -> None:
    """Add rejected envelopes to the quarantine; readers take each ``seq`` once."""
    store.append_days(store.with_day(M.rejected(judged), "received_at"), st.path("rejects"), ["seq"])


def read_outcomes(spark: SparkSession, st: Store) -> DataFrame:
    """The first outcome kept of every message."""
    return store.read_days(spark, st.path("outcomes"), OUTCOMES_SCHEMA).dropDuplicates(["seq"])


def add_outcomes(st: Store, judged: DataFrame) -> None:
    """Keep the outcome of every message, partitioned by arrival day."""
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("outcome")
    rows = judged.select("seq", "received_at", "message_type", "device_mac_addr", "registered", outcome)
    store.append_days(store.with_day(rows, "received_at"), st.path("outcomes"), ["seq"])


def judge_batch(
    spark: SparkSession,
    st: Store,
    messages: DataFrame,
    devices: DataFrame,
    root: str = M.DEFAULT_ROOT,
    registry_by_arrival: bool = False,
) -> DataFrame:
    """``messages`` judged against ``devices``, kept for several reads until the caller unpersists them.

    A message that an earlier batch rejected is left out: it stays as it was judged when it is
    delivered again, even if its device has been registered since.
    """
    if store.exists(spark, st.path("rejects")):
        messages = without_seen(messages, _first_rejects(spark, st))
    return _kept(M.classify(messages, devices, root=root, registry_by_arrival=registry_by_arrival))


def _kept(judged: DataFrame) -> DataFrame:
    # Envelope bytes are kept only for rejects, the one output that needs them.
    rejected_only = F.col("reason").isNotNull()
    return judged.select(
        F.when(rejected_only, F.col("topic")).alias("topic"),
        F.when(rejected_only, F.col("payload")).alias("payload"),
        "received_at", "seq", "device_mac_addr", "branch", "reason", "time", "temperature", "humidity",
        "rssi", "free_heap", "uptime", "min_heap", "ntp_sync",
    ).persist(StorageLevel.MEMORY_AND_DISK)  # lost blocks are judged again


def add_both(spark: SparkSession, st: Store, judged: DataFrame) -> None:
    """Add the accepted ones of judged messages to both series."""
    add_accepted(spark, st, "sensor_data", M.accepted_readings(judged))
    add_accepted(spark, st, "device_heartbeats", M.accepted_heartbeats(judged))


def ingest_batch(
    spark: SparkSession,
    st: Store,
    messages: DataFrame,
    devices: DataFrame,
    root: str = M.DEFAULT_ROOT,
    registry_by_arrival: bool = False,
) -> None:
    """Judge ``messages`` once, see :func:`judge_batch`, and add the outcome to the store."""
    judged = judge_batch(spark, st, messages, devices, root, registry_by_arrival)
    add_both(spark, st, judged)
    add_rejects(st, judged)  # last: a replay passes over what is in there
    judged.unpersist()


def replay_unknown(spark: SparkSession, st: Store, devices: DataFrame, root: str = M.DEFAULT_ROOT) -> None:
    """Judge the messages of unknown devices in the quarantine again, with the registry as it is now.

    Recovered ones join the series under their own arrival time and number, so they displace no
    later arrival, and leave the quarantine; others get the reason that now applies.
    """
    waiting = _first_rejects(spark, st).where(F.col("reason") == UNKNOWN).dropDuplicates(["seq"])
    settled = read_replayed(spark, st).where(F.col("outcome") != UNKNOWN).select("seq")
    messages = waiting.join(settled, "seq", "left_anti").select(*schemas.MESSAGES.names)
    judged = _kept(M.classify(messages, devices, root=root))
    add_both(spark, st, judged)
    outcome = F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome")
    rows = judged.select("seq", "device_mac_addr", outcome, utc_day(F.col("received_at")).alias(store.DAY))
    store.append_days(rows, st.path("replayed"), ["seq"])  # last: a replay that stopped is done again
    judged.unpersist()


def store_counts(spark: SparkSession, st: Store) -> DataFrame:
    """Rows of both stored series and distinct rejected ``seq`` values."""
    tables = {name: read_series(spark, st, name) for name in ("sensor_data", "device_heartbeats")} | {"rejects": read_rejects(spark, st)}
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("target"), "row_count") for name, rows in tables.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
