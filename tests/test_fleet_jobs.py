"""Replays, the status board, views over a maintained store, range periods and sensor bias."""

from __future__ import annotations

import datetime as dt
import statistics
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import history as H
from fleetlake.plans import catalog, feed_jobs, history_jobs, upkeep
from fleetlake.plans.ingest import Store, ingest_batch, read_rejects, read_replayed, read_series, replay_unknown
from fleetlake.plans.inputs import judging_input
from fleetlake.sources import read_table
from fleetlake.streaming import jobs, monitor
from tests.compare import spark_rows
from tests.helpers import heartbeat, mac, reading, registry, tables, ts

AS_OF = ts("2024-04-01T00:00:00")
BOOT = 3602 * 1_000_000


def ordered(df):
    return sorted(spark_rows(df.select(*sorted(df.columns))), key=str)


def contents(spark, st):
    return [ordered(read_series(spark, st, s)) for s in ("sensor_data", "device_heartbeats")] + [ordered(read_rejects(spark, st))]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_replay_leaves_what_a_batch_ingest_leaves(spark, folder, tmp_path):
    messages, devices = judging_input(spark, folder)
    late, whole = Store(str(tmp_path / "late"), folder), Store(str(tmp_path / "whole"), folder)
    ingest_batch(spark, late, messages, devices, registry_by_arrival=True)
    waiting = {r["seq"] for r in read_rejects(spark, late).where("reason = 'unknown_device'").collect()}
    replay_unknown(spark, late, devices)
    ingest_batch(spark, whole, messages, devices)
    assert contents(spark, late) == contents(spark, whole)
    replayed = ordered(read_replayed(spark, late))
    assert {r[-1] for r in replayed} == waiting and len(replayed) == len(waiting)
    replay_unknown(spark, late, devices)
    assert ordered(read_replayed(spark, late)) == replayed and contents(spark, late) == contents(spark, whole)
    assert ordered(feed_jobs.replay_unknown_devices(spark, folder)) == replayed


def test_replayed_messages_get_their_new_reason_and_displace_nothing(spark, tmp_path):
    base, new = registry(), mac(30)
    base["devices"].append((6, new, None, ts("2024-01-15T12:00:00"), None))
    # Messages made up for the test: three come before the device is registered, one after.
    bodies = [
        reading(new, temperature=1), reading(new, timestamp="2024-02-30T10:00:00Z"), heartbeat(new, rssi="strong"), reading(new, temperature=2),
    ]
    kinds = ["data", "data", "heartbeat", "data"]
    feed = [(f"fleet/sensor/{new}/{k}", b, ts("2024-01-15T11:00:00") + dt.timedelta(seconds=n), n) for n, (k, b) in enumerate(zip(kinds, bodies), 1)]
    feed[3] = (*feed[3][:2], ts("2024-01-15T12:30:00"), 4)
    where = tables(spark, messages=feed, **base)
    st = Store(str(tmp_path))
    messages, devices = judging_input(spark, where)
    ingest_batch(spark, st, messages, devices, registry_by_arrival=True)
    replay_unknown(spark, st, devices)
    assert {r["seq"]: r["outcome"] for r in read_replayed(spark, st).collect()} == {1: "accepted", 2: "bad_timestamp", 3: "bad_value"}
    assert {r["seq"]: r["reason"] for r in read_rejects(spark, st).collect()} == {2: "bad_timestamp", 3: "bad_value"}
    assert [r["temperature"] for r in read_series(spark, st, "sensor_data").collect()] == [2.0]


def test_board_equals_the_batch_views(spark, folder):
    readings = {r["device_mac_addr"]: r for r in feed_jobs.messages_to_latest_readings(spark, folder).collect()}
    health = {r["device_mac_addr"]: r for r in feed_jobs.messages_to_device_health(spark, folder, AS_OF).collect()}
    rows = jobs.fleet_monitor(spark, folder, AS_OF).collect()
    assert len(rows) == read_table(spark, folder, "devices").count()
    for r in rows:
        last, beat = readings.get(r["device_mac_addr"]), health.get(r["device_mac_addr"])
        assert (r["last_reading"], str(r["temperature"]), str(r["humidity"])) == (
            (last["time"], str(last["temperature"]), str(last["humidity"])) if last else (None, "None", "None"))
        assert (r["last_heartbeat"], r["health_status"]) == ((beat["last_heartbeat"], beat["health_status"]) if beat else (None, None))


def test_monitor_runs_on_takes_in_new_files_and_resumes(spark, tmp_path):
    base, landing = registry(), tmp_path / "landing"
    landing.mkdir()
    devices = read_table(spark, tables(spark, **base), "devices")
    st, checkpoint = Store(str(tmp_path / "store")), str(tmp_path / "checkpoint")

    def land(n):  # made-up readings, and a body that is no JSON
        rows = [
            (f"fleet/sensor/{mac(10)}/data", reading(mac(10), temperature=n, timestamp=f"2024-01-15T10:0{n}:00Z"), ts("2024-01-15T11:00:00"), 2 * n),
            (f"fleet/sensor/{mac(11)}/data", b"{broken", ts("2024-01-15T11:00:00"), 2 * n + 1),
        ]
        read_table(spark, tables(spark, messages=rows), "messages").coalesce(1).write.parquet(f"{landing}/part-{n}")

    def start():
        return monitor.start_monitor(spark, st, f"{landing}/*", lambda: devices, checkpoint, interval="200 milliseconds")

    def shown():
        board = monitor.fleet_status(spark, st, devices, ts("2024-01-15T10:05:00"))
        return {r["device_mac_addr"]: r["temperature"] for r in board.collect()}

    land(1)
    query = start()
    query.processAllAvailable()
    assert shown() == {mac(10): 1.0} | {mac(n): None for n in range(11, 15)}
    time.sleep(1)
    assert query.isActive  # idle, not ended
    land(2)
    query.processAllAvailable()
    query.stop()
    assert shown()[mac(10)] == 2.0
    land(3)
    query = start()
    query.processAllAvailable()
    query.stop()
    assert shown()[mac(10)] == 3.0 and read_series(spark, st, "sensor_data").count() == 3
    assert sorted(r["seq"] for r in read_rejects(spark, st).collect()) == [3, 5, 7]


def test_names_over_a_store_show_merged_series_and_stored_rollups(spark, data_root):
    folder = str(data_root / "odd")
    rows = {r["name"]: r["row_count"] for r in catalog.maintained_views(spark, folder, AS_OF).collect()}
    counts = {r["target"]: r["row_count"] for r in feed_jobs.batch_ingest(spark, folder).collect()}
    assert {s: rows[s] for s in ("sensor_data", "device_heartbeats")} == {s: counts[s] for s in ("sensor_data", "device_heartbeats")}
    assert rows["sites"] == read_table(spark, folder, "sites").count()
    assert ordered(spark.table("latest_sensor_readings")) == ordered(feed_jobs.messages_to_latest_readings(spark, folder))
    assert ordered(spark.table("device_health")) == ordered(feed_jobs.messages_to_device_health(spark, folder, AS_OF))
    assert ordered(spark.table("sensor_data_semi_hourly")) == ordered(upkeep.refresh_30min(spark, folder, AS_OF))
    assert ordered(spark.table("sensor_data_hourly")) == ordered(upkeep.refresh_hourly(spark, folder, AS_OF))


def test_readings_are_merged_once_for_all_rollups(spark, monkeypatch):
    merged = spark.sparkContext.accumulator(0)

    @F.udf("float")
    def counted(value):
        merged.add(1)
        return value

    def counting(*args):
        return read_series(*args).withColumn("temperature", counted("temperature"))

    monkeypatch.setattr(upkeep, "read_series", counting)
    # Readings made up for the test: one before the refresh window, two in it, and one that the feed adds.
    stored = [(ts(t), mac(10), 20.0, 50.0, ts(t)) for t in ("2024-03-01T10:00:00", "2024-03-30T10:10:00", "2024-03-30T10:40:00")]
    feed = [(f"fleet/sensor/{mac(10)}/data", reading(mac(10), timestamp="2024-03-31T10:00:00Z"), ts("2024-03-31T10:00:01"), 1)]
    folder = tables(spark, sensor_data=stored, messages=feed, **registry())
    rows = {r["name"]: r["row_count"] for r in catalog.maintained_views(spark, folder, AS_OF).collect()}
    assert (rows["sensor_data_semi_hourly"], rows["sensor_data_hourly"]) == (4, 3)
    assert merged.value == 3 + 3  # all for the backfill, the window's for the refresh


def test_later_ingests_and_refreshes_show_under_the_same_names(spark, tmp_path):
    base = registry()

    def feed(n):  # readings made up for the test
        at = ts("2024-01-15T10:00:00") + dt.timedelta(hours=n)
        rows = [(f"fleet/sensor/{mac(10)}/data", reading(mac(10), timestamp=at.isoformat()), at, n)]
        return tables(spark, messages=rows, **base)

    def seen(name):
        return spark.sql(f"SELECT count(*) FROM {name}").first()[0]

    where = feed(1)
    st, as_of = Store(str(tmp_path), where), ts("2024-01-15T23:00:00")
    ingest_batch(spark, st, *judging_input(spark, where))
    upkeep.backfill_rollup(spark, st, "sensor_data_semi_hourly")
    upkeep.backfill_rollup(spark, st, "sensor_data_hourly")
    catalog.register_store_views(spark, st, as_of)
    assert (seen("sensor_data"), seen("sensor_data_hourly")) == (1, 1)
    ingest_batch(spark, st, *judging_input(spark, feed(2)))
    catalog.refresh_store_views(spark)
    assert (seen("sensor_data"), seen("sensor_data_hourly")) == (2, 1)
    upkeep.refresh_rollup(spark, st, "sensor_data_hourly", as_of)
    catalog.refresh_store_views(spark)
    assert seen("sensor_data_hourly") == 2


def test_out_of_range_periods(spark, folder):
    by_device = defaultdict(list)
    for device, at, value in spark_rows(feed_jobs.merged_readings(spark, folder).select("device_mac_addr", "time", "temperature")):
        if value not in (None, "nan") and at != BOOT:
            by_device[device].append((at, value))
    site, wanted = dict(spark_rows(read_table(spark, folder, "devices").select("device_mac_addr", "site_ref"))), []
    for device, rows in by_device.items():
        run = []
        for at, value in [*sorted(rows), (None, 20.0)]:
            if not 8 <= value <= 28:
                run.append((at, value))
            elif run:
                values = [v for _, v in run]
                wanted.append((device, site.get(device), run[0][0], at, len(run), min(values), max(values)))
                run = []
    found = spark_rows(history_jobs.out_of_range_periods(spark, folder, 8.0, 28.0))
    assert sorted(found, key=str) == sorted(wanted, key=str) and max(r[4] for r in wanted) > 1


def test_limits_are_permitted_and_periods_cross_days(spark):
    times = ["2024-01-01T10:00:00", "2024-01-01T23:00:00", "2024-01-03T01:00:00", "2024-01-05T00:00:00", "2024-01-05T01:00:00"]
    rows = [(mac(1), ts(t), v) for t, v in zip(times, [8.0, 7.0, 30.0, 28.0, 29.0])]
    found = spark_rows(H.out_of_range_periods(spark.createDataFrame(rows, "device_mac_addr string, time timestamp, temperature float"), 8.0, 28.0).selectExpr(
        "date_format(started, 'dd HH')", "date_format(ended, 'dd HH')", "readings", "lowest", "highest"))
    assert sorted(found) == [("01 23", "05 00", 2, 7.0, 30.0), ("05 01", None, 1, 29.0, 29.0)]


def test_sensor_bias(spark, folder):
    site = {d: s for d, s in spark_rows(read_table(spark, folder, "devices").select("device_mac_addr", "site_ref")) if s is not None}
    hours = defaultdict(dict)
    columns = ["device_mac_addr", "bucket_start", "avg_temperature", "avg_humidity"]
    for r in feed_jobs.messages_to_rollup_hourly(spark, folder).selectExpr(columns[0], "unix_micros(bucket_start) AS b", *columns[2:]).collect():
        for measure in ("temperature", "humidity"):
            value = r[f"avg_{measure}"]
            if r[0] in site and r["b"] != 3600 * 1_000_000 and value is not None and abs(value) < float("inf"):
                hours[site[r[0]], r["b"], measure][r[0]] = value
    pairs = defaultdict(list)
    for (_, _, measure), values in hours.items():
        if len(values) >= 3:
            for device, own in values.items():
                pairs[device, measure].append((own, statistics.median(values.values())))
    found = {(r[0], r[1]): r for r in history_jobs.sensor_bias(spark, folder).select("device_mac_addr", "measure", "site_ref", "hours", "own_average", "site_average").collect()}
    assert found.keys() == pairs.keys() and found
    for key, values in pairs.items():
        own, middle = (statistics.fmean(v) for v in zip(*values))
        assert found[key][2:4] == (site[key[0]], len(values)) and found[key][4:] == pytest.approx((own, middle))
