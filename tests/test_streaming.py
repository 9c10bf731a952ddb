"""Stream ingestion equals one batch, for any split into micro-batches and across restarts."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import views as V
from fleetlake.plans.feed_jobs import merged_heartbeats, merged_readings
from fleetlake.plans.ingest import Store, ingest_batch, read_rejects, read_series
from fleetlake.sources import read_table
from fleetlake.streaming.ingest import read_latest, run_stream_ingest, run_stream_latest
from tests.helpers import mac, reading, registry, tables, ts

SERIES = ["sensor_data", "device_heartbeats"]


def _store(spark, tables_dir):
    return Store(tempfile.mkdtemp(prefix="fleetlake-store-"), tables_dir)


def _landing(spark, tables_dir, parts):
    """The feed split into ``parts`` files by arrival time."""
    folder = tempfile.mkdtemp(prefix="fleetlake-landing-")
    messages = read_table(spark, tables_dir, "messages")
    bounds = messages.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        messages.where(cond).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def _snapshot(spark, st):
    out = {}
    for name in SERIES:
        cols = [c for c in read_series(spark, st, name).columns if c not in ("day",)]
        out[name] = sorted(tuple(r) for r in read_series(spark, st, name).select(*cols).collect())
    out["rejects"] = sorted(r[0] for r in read_rejects(spark, st).select("seq").collect())
    return out


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def batch_snapshot(spark, tables_dir):
    st = _store(spark, tables_dir)
    ingest_batch(spark, st, read_table(spark, tables_dir, "messages"), read_table(spark, tables_dir, "devices"))
    return st, _snapshot(spark, st)


def _stream(spark, st, landing, tables_dir, checkpoint, **kw):
    run_stream_ingest(
        spark, st, landing, lambda: read_table(spark, tables_dir, "devices"), checkpoint,
        file_glob="*.parquet", **kw,
    )


def test_micro_batches_equal_one_batch(spark, tables_dir, batch_snapshot):
    st = _store(spark, tables_dir)
    landing = _landing(spark, tables_dir, 4)
    _stream(spark, st, f"{landing}/*", tables_dir, tempfile.mkdtemp(prefix="ckpt-"), max_files_per_trigger=1)
    assert _snapshot(spark, st) == batch_snapshot[1]


@pytest.mark.parametrize("series, merged", [("sensor_data", merged_readings), ("device_heartbeats", merged_heartbeats)])
def test_latest_rows_in_state_equal_the_batch_view_across_a_restart(spark, tables_dir, series, merged):
    st = _store(spark, tables_dir)
    landing, staged = _landing(spark, tables_dir, 3), tempfile.mkdtemp(prefix="fleetlake-staged-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    for parts in ((2, 0), (1,)):  # files land out of order, the last one before the restart
        for i in parts:
            shutil.copytree(f"{landing}/part-{i:03d}", f"{staged}/part-{i:03d}")
        run_stream_latest(spark, st, series, f"{staged}/*", read_table(spark, tables_dir, "devices"), checkpoint, max_files_per_trigger=1)
    expected = V.latest_per_device(merged(spark, tables_dir))
    found = read_latest(spark, st, series).select(*expected.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_restart_and_replay_change_nothing(spark, tables_dir, batch_snapshot):
    st = _store(spark, tables_dir)
    landing = _landing(spark, tables_dir, 4)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    staged = tempfile.mkdtemp(prefix="fleetlake-staged-")
    # First run sees two files; the other two land before the restart.
    for i in range(2):
        shutil.copytree(f"{landing}/part-{i:03d}", f"{staged}/part-{i:03d}")
    _stream(spark, st, f"{staged}/*", tables_dir, checkpoint, max_files_per_trigger=1)
    for i in range(2, 4):
        shutil.copytree(f"{landing}/part-{i:03d}", f"{staged}/part-{i:03d}")
    _stream(spark, st, f"{staged}/*", tables_dir, checkpoint, max_files_per_trigger=1)
    assert _snapshot(spark, st) == batch_snapshot[1]
    # Replaying the whole feed as one more batch is harmless.
    ingest_batch(spark, st, read_table(spark, tables_dir, "messages"), read_table(spark, tables_dir, "devices"))
    assert _snapshot(spark, st) == batch_snapshot[1]


def test_unreadable_registry_fails_the_batch_and_the_rerun_resumes(spark, tables_dir, batch_snapshot):
    st = _store(spark, tables_dir)
    landing = _landing(spark, tables_dir, 2)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")

    def broken():
        raise OSError("registry unavailable")  # made up for the test

    with pytest.raises(Exception):
        run_stream_ingest(spark, st, f"{landing}/*", broken, checkpoint, file_glob="*.parquet")
    _stream(spark, st, f"{landing}/*", tables_dir, checkpoint, max_files_per_trigger=1)
    assert _snapshot(spark, st) == batch_snapshot[1]


def test_a_rejected_message_stays_rejected_after_registration(spark):
    # Messages made up for the test: one device is registered only before the redelivery.
    arrival = ts("2024-01-15T10:00:05")
    feed = [(f"iot/sensor/{mac(99)}/data", reading(mac(99)), arrival, 1), (f"iot/sensor/{mac(10)}/data", reading(mac(10)), arrival, 2)]
    folder = tables(spark, messages=feed, **registry())
    messages, devices = read_table(spark, folder, "messages"), read_table(spark, folder, "devices")
    st = Store(tempfile.mkdtemp(prefix="fleetlake-store-"))
    ingest_batch(spark, st, messages, devices, root="iot")
    before = _snapshot(spark, st)
    assert before["rejects"] == [1] and len(before["sensor_data"]) == 1
    registered = devices.unionByName(devices.limit(1).withColumn("device_mac_addr", F.lit(mac(99))))
    ingest_batch(spark, st, messages, registered, root="iot")
    assert _snapshot(spark, st) == before
