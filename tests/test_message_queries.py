"""Each message query returns, row by row, what the plain-Python message rules say."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlake.plans import feed_jobs, series_jobs
from tests import message_rules as rules
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.helpers import ts

BOOT_CLOCK = "1970-01-01 01:00:02"
# The instant the reference SQL looks back from; late messages of the feed fall before it.
FEED_START = ts("2024-03-25T00:00:00")
COUNTERS = {"rssi": -999, "free_heap": 0, "uptime": 0, "min_heap": 0}


def messages(tables_dir: str) -> list[dict]:
    """Every envelope once; a redelivery is identical to the first copy."""
    return list({m["seq"]: m for m in pq.read_table(f"{tables_dir}/messages.parquet").to_pylist()}.values())


def decoded(tables_dir: str):
    """``message, device, kind, object or None`` of every routed message."""
    for m in messages(tables_dir):
        parts = m["topic"].split("/")
        if len(parts) == 4 and parts[:2] == ["fleet", "sensor"] and parts[3] in ("data", "heartbeat"):
            yield m, parts[2], parts[3], rules.decode(m["payload"])


def identified(tables_dir: str, wanted_kind: str):
    for m, device, kind, obj in decoded(tables_dir):
        if kind == wanted_kind and obj is not None and obj.get("device_id") == device:
            yield m, device, obj


def is_complete(device: str, obj: dict) -> bool:
    return bool(device) and obj.get("temperature") is not None and obj.get("humidity") is not None and bool(obj.get("timestamp"))


def complete_readings(tables_dir: str):
    return ((m, obj) for m, device, obj in identified(tables_dir, "data") if is_complete(device, obj))


def payload_rows(tables_dir):
    return [(m["seq"], obj is not None, None if obj is None else sorted(obj)) for m, _, _, obj in decoded(tables_dir)]


def identity_rows(tables_dir):
    return [(m["seq"], device, obj.get("device_id") == device) for m, device, _, obj in decoded(tables_dir) if obj is not None]


def valid_rows(tables_dir):
    return [(m["seq"], device, is_complete(device, obj)) for m, device, obj in identified(tables_dir, "data")]


def reading_rows(tables_dir):
    for m, obj in complete_readings(tables_dir):
        (one, temperature), (other, humidity) = rules.measure(obj["temperature"]), rules.measure(obj["humidity"])
        outcome = next((x for x in ("bad_measure", "bad_value") if x in (one, other)), "ok")
        yield (m["seq"], outcome, *((temperature, humidity) if outcome == "ok" else (None, None)))


def default_rows(tables_dir):
    for m, device, obj in identified(tables_dir, "heartbeat"):
        if device:
            missing = [x for x in COUNTERS if obj.get(x) is None] + [x for x in ("ntp_sync", "timestamp") if x not in obj]
            yield m["seq"], device, sorted(missing)


def heartbeat_rows(tables_dir):
    for m, device, obj in identified(tables_dir, "heartbeat"):
        if device:
            values = [default if obj.get(x) is None else rules.int32(obj[x]) for x, default in COUNTERS.items()]
            synced = obj.get("ntp_sync", False)
            synced = None if synced is None else rules.boolean(synced)
            bad = None in values or synced is rules.MISSING
            yield (m["seq"], bad, *([None] * 5 if bad else [*values, synced]))


def timestamp_rows(tables_dir, discard_negative=False):
    for m, _, _, obj in decoded(tables_dir):
        if obj is not None and "timestamp" in obj:
            time, fell_back, bad = rules.normalize(obj["timestamp"], m["received_at"], discard_negative)
            yield m["seq"], None if bad else time, fell_back, bad


def repaired_rows(tables_dir):
    for m, obj in complete_readings(tables_dir):
        repaired = obj["timestamp"] == BOOT_CLOCK
        yield m["seq"], repaired, m["received_at"] if repaired else rules.normalize(obj["timestamp"], m["received_at"])[0]


def plain(value):
    """Instants as naive UTC, as Spark hands them over in a UTC session."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(value, dt.datetime) and value.tzinfo else value


def by_seq(rows) -> dict:
    found = [tuple(plain(x) for x in row) for row in rows]
    keyed = {row[0]: row for row in found}
    assert len(keyed) == len(found)
    return keyed


def last_readings(tables_dir: str) -> dict:
    """The accepted reading of each device and time that arrived last."""
    registered = set(pq.read_table(f"{tables_dir}/devices.parquet")["device_mac_addr"].to_pylist())
    last = {}
    for m in sorted(messages(tables_dir), key=lambda m: (m["received_at"], m["seq"])):
        found = rules.judge(m["topic"], m["payload"], m["received_at"], registered)
        if found["reason"] is None and "temperature" in found:
            device = m["topic"].split("/")[2]
            last[device, found["time"]] = {
                "time": found["time"], "device_mac_addr": device, "temperature": found["temperature"],
                "humidity": found["humidity"], "reception_time": m["received_at"],
            }
    return last


def test_last_write_wins(spark, sf0001):
    columns = ["device_mac_addr", "time", "temperature", "humidity", "reception_time"]
    got = {tuple(r) for r in feed_jobs.last_write_wins(spark, sf0001).select(*columns).collect()}
    assert got == {tuple(plain(r[c]) for c in columns) for r in last_readings(sf0001).values()}


@pytest.mark.parametrize(
    "job, sql",
    [
        (feed_jobs.messages_to_latest_readings, series_jobs.LATEST_READINGS_SQL),
        (feed_jobs.messages_to_rollup_30min, series_jobs.ROLLUP_30MIN_SQL),
        (feed_jobs.messages_to_rollup_hourly, series_jobs.ROLLUP_HOURLY_SQL),
        (partial(feed_jobs.messages_to_counts_24h, as_of=FEED_START), series_jobs.DEVICE_COUNTS_24H_SQL),
        (partial(feed_jobs.ingest_to_recent_hourly, as_of=FEED_START), series_jobs.RECENT_HOURLY_SQL),
    ],
    ids=["latest", "30min", "hourly", "counts", "recent"],
)
def test_dashboards_over_the_merged_feed(spark, sf0001, job, sql):
    stored = pq.read_table(f"{sf0001}/sensor_data.parquet")
    merged = {(r["device_mac_addr"], r["time"]): r for r in stored.to_pylist()} | last_readings(sf0001)
    database = duck(sf0001)
    database.execute("DROP VIEW sensor_data")
    database.register("sensor_data", pa.Table.from_pylist(list(merged.values()), schema=stored.schema))
    assert_same_rows(spark_rows(job(spark, sf0001)), duck_rows(database, sql))
