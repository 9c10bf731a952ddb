"""The Spark judging of every landed message agrees with a row-by-row Python statement."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.operators.messages import classify
from fleetlake.sources import read_table
from tests.message_rules import judge

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(t):
    if t is None:
        return None
    return (t - EPOCH) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_message_judged_as_the_rules_say(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    judged = classify(read_table(spark, tables_dir, "messages"), read_table(spark, tables_dir, "devices"))
    got = {
        r["seq"]: r
        for r in judged.select(
            "seq", "reason", F.unix_micros("time").alias("time"), "temperature", "humidity",
            "rssi", "free_heap", "uptime", "min_heap", "ntp_sync",
        ).collect()
    }
    registered = set(pq.read_table(f"{tables_dir}/devices.parquet").column("device_mac_addr").to_pylist())
    messages = pq.read_table(f"{tables_dir}/messages.parquet").to_pylist()
    mismatches = []
    for m in messages:
        want = judge(m["topic"], m["payload"], m["received_at"], registered)
        have = got[m["seq"]]
        fields = {"reason": have["reason"]}
        if want["reason"] is None:
            fields["time"] = have["time"]
            want = {**want, "time": _micros(want["time"])}
            for k in ("temperature", "humidity", "rssi", "free_heap", "uptime", "min_heap", "ntp_sync"):
                if k in want:
                    fields[k] = have[k]
        if any(fields.get(k) != v for k, v in want.items()):
            mismatches.append((m["seq"], m["topic"], m["payload"][:160], want, fields))
    assert not mismatches, f"{len(mismatches)} mismatches, first: {mismatches[:5]}"
