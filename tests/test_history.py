"""Jobs over the merged series' history against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.messages import accepted_readings
from fleetlake.plans import feed_jobs, history_jobs, series_jobs
from fleetlake.plans.ingest import Store, ingest_batch
from fleetlake.sources import read_table
from fleetlake.streaming import changes, jobs
from tests.compare import spark_rows
from tests.helpers import mac, reading, registry, tables, ts

AS_OF = ts("2024-04-01T00:00:00")
MINUTE = 60_000_000
BOOT = 3602 * 1_000_000


def micros(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def by_device(spark, folder):
    """Merged heartbeats of each device by time, without boot-clock ones."""
    found = defaultdict(list)
    columns = ["device_mac_addr", "time", "uptime", "rssi", "free_heap", "min_heap"]
    for device, *row in sorted(spark_rows(feed_jobs.merged_heartbeats(spark, folder).select(*columns)), key=lambda r: r[:2]):
        if row[0] != BOOT:
            found[device].append(row)
    return found


def test_offline_periods(spark, folder, by_device):
    wanted = []
    for device, rows in by_device.items():
        times = [r[0] for r in rows]
        wanted += [(device, a + 30 * MINUTE, b) for a, b in zip(times, times[1:]) if b - a > 30 * MINUTE]
        if times[-1] + 30 * MINUTE <= micros(AS_OF):
            wanted.append((device, times[-1] + 30 * MINUTE, None))
    found = spark_rows(history_jobs.offline_periods(spark, folder, AS_OF))
    assert sorted(found, key=str) == sorted(wanted, key=str) and len(wanted) > 100
    health = feed_jobs.messages_to_device_health(spark, folder, AS_OF).where("health_status = 'offline'").select("device_mac_addr")
    assert {r[0] for r in found if r[2] is None} == {r[0] for r in health.collect() if r[0] in by_device}


def test_device_restarts(spark, folder, by_device):
    wanted = []
    for device, rows in by_device.items():
        rows = [r for r in rows if r[1] and r[1] > 0]
        for before, row in zip(rows, rows[1:]):
            started = row[0] - row[1] * 1_000_000
            if started > before[0]:
                wanted.append((device, before[0], started, row[0], *before[2:]))
    found = spark_rows(history_jobs.device_restarts(spark, folder))
    assert sorted(found, key=str) == sorted(wanted, key=str) and wanted


def test_late_arrivals(spark, folder):
    late = defaultdict(list)
    for device, time, received in spark_rows(feed_jobs.merged_readings(spark, folder).select("device_mac_addr", "time", "reception_time")):
        if received is not None and received - time > 7 * 24 * 60 * MINUTE:
            late[device].append((time, received - time))
    wanted = [(d, len(x), min(x)[0], max(x)[0], max(lag for _, lag in x) // 1_000_000) for d, x in late.items()]
    assert sorted(spark_rows(history_jobs.late_arrivals(spark, folder))) == sorted(wanted) and wanted


def test_unregistered_devices_add_up(spark, folder):
    rows = history_jobs.unregistered_devices(spark, folder).collect()
    rejected = feed_jobs.reject_counts(spark, folder).where("reason = 'unknown_device'").agg(F.sum("messages")).first()[0]
    assert sum(r["messages"] for r in rows) == rejected and len({r["device_mac_addr"] for r in rows}) == len(rows)


def test_other_spellings_of_registered_devices(spark):
    base = registry()
    base["devices"] += [(7, "0a0b0c0d0e0f", None, None, None), (8, "0A-0B-0C-0D-0E-0F", None, None, None)]
    sent = ["0A:0B:0C:0D:0E:0F", "0A:0B:0C:0D:0E", mac(10)]
    feed = [(f"fleet/sensor/{d}/data", reading(d), ts("2024-01-15T10:00:00"), n) for n, d in enumerate(sent)]
    found = {r[0]: r[-1] for r in history_jobs.unregistered_devices(spark, tables(spark, messages=feed, **base)).collect()}
    assert found == {sent[0]: "0A-0B-0C-0D-0E-0F", sent[1]: None}


def test_rollup_drift(spark, folder):
    """Each bucket is recomputed as it stood at its last refresh, found by trying all of them."""
    step, week, end = 5 * MINUTE, 7 * 24 * 60 * MINUTE, micros(AS_OF)
    stored = {r[:2]: r[2:] for r in spark_rows(read_table(spark, folder, "sensor_data").select("device_mac_addr", "time", "temperature", "humidity"))}
    columns = ["device_mac_addr", "time", "temperature", "humidity", "received_at", "seq"]
    arrivals = defaultdict(list)
    for device, time, *row in spark_rows(accepted_readings(feed_jobs.judged_feed(spark, folder)).select(*columns)):
        arrivals[device, time // (30 * MINUTE) * 30 * MINUTE].append((time, *row))
    in_bucket = defaultdict(dict)
    for (device, time), values in stored.items():
        in_bucket[device, time // (30 * MINUTE) * 30 * MINUTE][time] = values

    def state(key, until):
        rows = dict(in_bucket[key])
        for time, temperature, humidity, received, _ in sorted(arrivals[key], key=lambda r: (r[3], r[4])):
            if received <= until:
                rows[time] = (temperature, humidity)
        parts = []
        for i in (0, 1):
            real = [v[i] for v in rows.values() if v[i] is not None]
            number = [v for v in real if v != "nan"]
            parts.append((len(real), "nan" if len(number) < len(real) else round(sum(number) / len(real), 4) if real else None, min(number, default=None), max(number, default=None)))
        return (parts[0], parts[1][1:]) if rows else None

    wanted = set()
    for key in list(arrivals):
        runs = [t for t in (min(end // step * step, (key[1] + week) // step * step),) if t >= key[1] + 30 * MINUTE]
        if state(key, end * 2) != state(key, runs[0] if runs else -1):
            wanted.add(key)
    found = history_jobs.rollup_drift(spark, folder, AS_OF)
    assert {r[:2] for r in spark_rows(found)} == wanted and wanted
    last = {r[:2]: r[2] for r in spark_rows(found.select("device_mac_addr", "bucket_start", "last_arrival"))}
    assert last == {key: max(r[3] for r in arrivals[key]) for key in wanted}


def test_loads_hand_over_each_change_once(spark, folder):
    found = spark_rows(changes.warehouse_load(spark, folder))
    merged = {r[:2]: r for r in spark_rows(feed_jobs.merged_readings(spark, folder).select("device_mac_addr", "time", "temperature", "humidity", "reception_time"))}
    before = set(spark_rows(read_table(spark, folder, "sensor_data").select("device_mac_addr", "time")))
    touched = set(spark_rows(accepted_readings(feed_jobs.judged_feed(spark, folder)).select("device_mac_addr", "time")))
    assert sorted(found, key=str) == sorted(((*merged[k], "update" if k in before else "insert") for k in touched), key=str)


def test_a_failed_load_is_repeated_and_the_next_one_is_empty(spark, tmp_path, monkeypatch):
    devices = registry()

    def feed(n):  # messages made up for the test
        rows = [(f"fleet/sensor/{mac(10)}/data", reading(mac(10), temperature=n), ts("2024-01-15T10:00:00") + dt.timedelta(hours=n), n)]
        return read_table(spark, tables(spark, messages=rows, **devices), "messages")

    registered = read_table(spark, tables(spark, **devices), "devices")
    st = Store(str(tmp_path))
    assert changes.next_load(spark, st, "sensor_data").count() == 0
    ingest_batch(spark, st, feed(1), registered)
    with monkeypatch.context() as broken, pytest.raises(Exception):
        broken.setattr(changes, "winners", None)
        changes.next_load(spark, st, "sensor_data")
    assert [(r["temperature"], r["change"]) for r in changes.next_load(spark, st, "sensor_data").collect()] == [(1.0, "insert")]
    assert changes.next_load(spark, st, "sensor_data").count() == 0
    ingest_batch(spark, st, feed(2), registered)
    assert [(r["temperature"], r["change"]) for r in changes.next_load(spark, st, "sensor_data").collect()] == [(2.0, "update")]


def test_streams_equal_their_batch_jobs(spark, folder):
    def rows(df):
        return sorted(spark_rows(df.select(*sorted(df.columns))), key=str)

    assert rows(jobs.stream_latest_readings(spark, folder)) == rows(feed_jobs.messages_to_latest_readings(spark, folder))
    assert rows(jobs.stream_device_health(spark, folder, AS_OF)) == rows(feed_jobs.messages_to_device_health(spark, folder, AS_OF))
    assert rows(jobs.stream_rejects(spark, folder)) == rows(feed_jobs.rejected_messages(spark, folder))
    assert rows(jobs.stream_ingest(spark, folder)) == rows(feed_jobs.batch_ingest(spark, folder))
    assert rows(feed_jobs.upsert_readings(spark, folder)) == rows(feed_jobs.merged_readings(spark, folder).drop("seq"))


def test_dashboard_order(spark, folder):
    def newest_first(rows):
        return sorted(rows, key=lambda r: (-r[1], r[0]))

    for job in (series_jobs.ordered_rollup_30min, series_jobs.ordered_rollup_hourly):
        rows = spark_rows(job(spark, folder).select("device_mac_addr", "bucket_start"))
        assert rows == newest_first(rows) and rows
    for df in (series_jobs.ordered_latest_readings(spark, folder), series_jobs.ordered_device_health(spark, folder, AS_OF)):
        devices = [r[0] for r in df.select("device_mac_addr").collect()]
        assert devices == sorted(devices) and devices
