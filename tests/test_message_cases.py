"""Hand-written messages, one change each, and the outcome the rules give them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.messages import classify
from fleetlake.sources import read_table
from tests.helpers import heartbeat, mac, reading, registry, tables, ts

ARRIVAL = ts("2024-01-15T10:00:02")
D = mac(10)

# Made-up envelopes for the test: (topic, payload, expected reason).
CASES = [
    (f"other/sensor/{D}/data", reading(D), "bad_topic"),
    (f"fleet/sensor/{D}", reading(D), "bad_topic"),
    (f"fleet/sensor/{D}/data/", reading(D), "bad_topic"),
    (f"/fleet/sensor/{D}/data", reading(D), "bad_topic"),
    (f"fleet/sensor/{D}/status", reading(D), "unsupported_type"),
    (f"fleet/sensor/{D}/DATA", reading(D), "unsupported_type"),
    (f"fleet/sensor/{D}/data", reading(D)[:-5], "bad_json"),
    (f"fleet/sensor/{D}/data", reading(D) + b" trailing", "bad_json"),
    (f"fleet/sensor/{D}/data", reading(D).replace(b'"', b"'"), "bad_json"),
    (f"fleet/sensor/{D}/data", b"\xff" + reading(D), "bad_json"),
    (f"fleet/sensor/{D}/data", b"\xef\xbb\xbf" + reading(D), "bad_json"),
    (f"fleet/sensor/{D}/data", b"[]", "bad_json"),
    (f"fleet/sensor/{D}/data", b"null", "bad_json"),
    (f"fleet/sensor/{D}/data", b"", "bad_json"),
    (f"fleet/sensor/{D}/data", reading(D, temperature=...) .replace(b"}", b', "temperature": NaN}'), "bad_json"),
    (f"fleet/sensor/{D}/data", reading(D, device_id=...), "id_mismatch"),
    (f"fleet/sensor/{D}/data", reading(D.lower()), "id_mismatch"),
    (f"fleet/sensor/{D}/data", reading(D, device_id=10), "id_mismatch"),
    ("fleet/sensor//data", reading(""), "missing_field"),
    ("fleet/sensor//heartbeat", heartbeat(""), "missing_field"),
    (f"fleet/sensor/{mac(15)}/data", reading(mac(15)), "unknown_device"),
    (f"fleet/sensor/{mac(15)}/heartbeat", heartbeat(mac(15)), "unknown_device"),
    (f"fleet/sensor/{mac(14)}/data", reading(mac(14)), None),
    (f"fleet/sensor/{D}/data", reading(D, fw="1.2.3"), None),
    (f"fleet/sensor/{D}/data", reading(D, humidity=...), "missing_field"),
    (f"fleet/sensor/{D}/data", reading(D, humidity=None), "missing_field"),
    (f"fleet/sensor/{D}/data", reading(D, timestamp=...), "missing_field"),
    (f"fleet/sensor/{D}/data", reading(D, timestamp=""), "missing_field"),
    (f"fleet/sensor/{D}/data", reading(D, timestamp=0), "missing_field"),
    (f"fleet/sensor/{D}/data", reading(D, temperature="warm"), "bad_measure"),
    (f"fleet/sensor/{D}/data", reading(D, temperature="1d"), "bad_measure"),
    (f"fleet/sensor/{D}/data", reading(D, temperature=[1]), "bad_measure"),
    (f"fleet/sensor/{mac(15)}/data", reading(mac(15), temperature="warm"), "bad_measure"),
    (f"fleet/sensor/{D}/data", reading(D, temperature="NaN"), "bad_measure"),
    (f"fleet/sensor/{D}/data", reading(D, temperature=1e39), "bad_value"),
    (f"fleet/sensor/{D}/heartbeat", heartbeat(D, uptime=2147483648), "bad_value"),
    (f"fleet/sensor/{D}/heartbeat", heartbeat(D, rssi=True), "bad_value"),
    (f"fleet/sensor/{D}/heartbeat", heartbeat(D, ntp_sync=1), "bad_value"),
    (f"fleet/sensor/{D}/data", reading(D, timestamp="garbageZ"), "bad_timestamp"),
    (f"fleet/sensor/{D}/data", reading(D, timestamp="2024-02-30T10:00:00Z"), "bad_timestamp"),
    (f"fleet/sensor/{D}/data", reading(D, timestamp="TBD"), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(topic, body, ARRIVAL, i) for i, (topic, body, _) in enumerate(CASES)]
    folder = tables(spark, messages=rows, **registry())
    out = classify(read_table(spark, folder, "messages"), read_table(spark, folder, "devices"))
    return {r["seq"]: r for r in out.collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reason(judged, index):
    assert judged[index]["reason"] == CASES[index][2], CASES[index]


# Made-up accepted messages for the test: (topic, payload, column, expected stored value).
HB = f"fleet/sensor/{D}/heartbeat"
DATA = f"fleet/sensor/{D}/data"
VALUES = [
    (DATA, reading(D, temperature=0, humidity=0), "temperature", 0.0),
    (DATA, reading(D, temperature="21.5", humidity="21.5"), "temperature", 21.5),
    (DATA, reading(D, temperature=True), "temperature", 1.0),
    (DATA, reading(D, temperature=" -1e2 "), "temperature", -100.0),
    (DATA, reading(D, humidity=150), "humidity", 150.0),
    (HB, b'{"device_id": "%s"}' % D.encode(), "rssi", -999),
    (HB, b'{"device_id": "%s"}' % D.encode(), "free_heap", 0),
    (HB, b'{"device_id": "%s"}' % D.encode(), "ntp_sync", False),
    (HB, heartbeat(D, rssi=None, ntp_sync=None), "rssi", -999),
    (HB, heartbeat(D, rssi=None, ntp_sync=None), "ntp_sync", None),
    (HB, heartbeat(D, rssi=0), "rssi", 0),
    (HB, heartbeat(D, rssi=-67.5), "rssi", -68),
    (HB, heartbeat(D, rssi="-60"), "rssi", -60),
    (HB, heartbeat(D, rssi=2.5), "rssi", 3),
    (HB, heartbeat(D, ntp_sync="on"), "ntp_sync", True),
    (HB, heartbeat(D, ntp_sync=" OFF "), "ntp_sync", False),
    (HB, heartbeat(D, ntp_sync="yes"), "ntp_sync", True),
]

EPOCH = ts("1970-01-01T00:00:00")
TIMES = [
    (DATA, "2024-01-15T10:00:00Z", "2024-01-15T10:00:00"),
    (DATA, "2024-01-15T10:00:00+00:00", "2024-01-15T10:00:00"),
    (DATA, "2024-01-15T10:00:00", "2024-01-15T10:00:00"),
    (DATA, "2024-01-15 10:00:00", "2024-01-15T10:00:00"),
    (DATA, "20240115T100000", "2024-01-15T10:00:00"),
    (DATA, "2024-01-15T10:00:00+02:00", "2024-01-15T08:00:00"),
    (DATA, "2024-01-15T10:00:00-05:00", "2024-01-15T15:00:00"),
    (DATA, "2024-01-15", "2024-01-15T00:00:00"),
    (DATA, "2024-01-15T10:00:00.1234567Z", "2024-01-15T10:00:00.123456"),
    (DATA, "1970-01-01 01:00:02", "2024-01-15T10:00:02"),
    (DATA, "1970-01-01T01:00:02Z", "1970-01-01T01:00:02"),
    (DATA, "garbage", "2024-01-15T10:00:02"),
    (DATA, "2024", "2024-01-15T10:00:02"),
    (DATA, "10:00:00", "2024-01-15T10:00:02"),
    (DATA, "2024-02-30T10:00:00", "2024-01-15T10:00:02"),
    (DATA, 1705312800, "2024-01-15T10:00:02"),
    (HB, "1970-01-01 01:00:02", "1970-01-01T01:00:02"),
    (HB, ..., "2024-01-15T10:00:02"),
    (HB, None, "2024-01-15T10:00:02"),
]


@pytest.fixture(scope="module")
def accepted(spark):
    rows = [(topic, body, ARRIVAL, i) for i, (topic, body, _, _) in enumerate(VALUES)]
    for j, (topic, value, _) in enumerate(TIMES):
        body = reading(D, timestamp=value) if topic == DATA else heartbeat(D, timestamp=value)
        rows.append((topic, body, ARRIVAL, 1000 + j))
    folder = tables(spark, messages=rows, **registry())
    out = classify(read_table(spark, folder, "messages"), read_table(spark, folder, "devices"))
    return {r["seq"]: r for r in out.withColumn("micros", F.unix_micros("time")).collect()}


@pytest.mark.parametrize("index", range(len(VALUES)))
def test_stored_values(accepted, index):
    _, _, column, expected = VALUES[index]
    row = accepted[index]
    assert row["reason"] is None
    assert row[column] == expected


@pytest.mark.parametrize("index", range(len(TIMES)))
def test_event_times(accepted, index):
    row = accepted[1000 + index]
    assert row["reason"] is None
    assert row["micros"] == (ts(TIMES[index][2]) - EPOCH) // dt.timedelta(microseconds=1)


def test_legacy_negative_offset(spark):
    folder = tables(
        spark,
        messages=[(DATA, reading(D, timestamp="2024-01-15T10:00:00-05:00"), ARRIVAL, 1)],
        **registry(),
    )
    out = classify(read_table(spark, folder, "messages"), read_table(spark, folder, "devices"), discard_negative_offset=True)
    micros = out.select(F.unix_micros("time")).first()[0]
    assert micros == (ts("2024-01-15T10:00:00") - EPOCH) // dt.timedelta(microseconds=1)
