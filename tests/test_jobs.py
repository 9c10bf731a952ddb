"""Registry seeding, message accounting and registry refresh on hand-built and given tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import feed_jobs, registry_jobs
from tests.helpers import mac, registry, tables, ts

RUN = ts("2024-02-01T00:00:00")


def test_seed_sites_and_devices(spark):
    base = registry()
    site_batch = [
        (1, "SITE_001", "again", None),      # already registered: ignored
        (2, "SITE_NEW", "first", None),
        (3, "SITE_NEW", "second", None),     # later line of the same ref: ignored
        (4, None, "no ref", None),           # invalid
        (5, "X" * 51, "long", None),         # invalid
        (6, "site_new", "lower case", None), # a different ref
    ]
    device_batch = [
        (1, mac(10), "SITE_NEW"),   # known device keeps its site
        (2, mac(20), "SITE_NEW"),   # site added by the site batch
        (3, mac(21), "NOPE"),       # unknown site: invalid
        (4, None, "SITE_001"),      # invalid
        (5, mac(22), None),
        (6, mac(22), "SITE_001"),   # later line: ignored
    ]
    folder = tables(spark, site_inserts=site_batch, device_inserts=device_batch, **base)
    sites = {r["site_ref"]: r for r in registry_jobs.seed_sites(spark, folder, RUN).collect()}
    assert set(sites) == {"SITE_001", "SITE_002", "SITE_003", "SITE_004", "SITE_NEW", "site_new"}
    assert sites["SITE_001"]["site_name"] == "Site 1" and sites["SITE_NEW"]["site_name"] == "first"
    new_ids = [sites[r]["id"] for r in ("SITE_NEW", "site_new")]
    assert len(set(new_ids)) == 2 and min(new_ids) > 4
    devices = {r["device_mac_addr"]: r for r in registry_jobs.seed_devices(spark, folder, RUN).collect()}
    assert devices[mac(10)]["site_ref"] == "SITE_001"
    assert devices[mac(20)]["site_ref"] == "SITE_NEW"
    assert devices[mac(22)]["site_ref"] is None
    assert mac(21) not in devices and len(devices) == 7
    assert devices[mac(20)]["created_at"] is not None


def test_message_outcomes_laws(spark, data_root):
    folder = str(data_root / "odd")
    outcomes = feed_jobs.message_outcomes(spark, folder)
    messages = spark.read.parquet(f"{folder}/messages.parquet")
    assert outcomes.count() == messages.select("seq").distinct().count()
    rejected = outcomes.where(F.col("outcome") != "accepted")
    assert rejected.where(F.col("superseded").isNotNull()).count() == 0
    counts = {(r[0], r[1]): r[2] for r in feed_jobs.reject_counts(spark, folder).collect()}
    by_outcome = rejected.groupBy("outcome", "message_type").count().collect()
    assert counts == {(r[0], r[1]): r[2] for r in by_outcome}
    winners = outcomes.where((F.col("outcome") == "accepted") & ~F.col("superseded")).count()
    touched = feed_jobs.stamp_reception(spark, folder).count()
    assert winners == touched


def test_upsert_replaces_defaults_too(spark):
    d = mac(10)
    topic = f"fleet/sensor/{d}/heartbeat"
    full = b'{"device_id":"%s","rssi":-60,"free_heap":5,"uptime":6,"min_heap":4,"ntp_sync":true,"timestamp":"2024-01-15T10:00:00Z"}' % d.encode()
    bare = b'{"device_id":"%s","timestamp":"2024-01-15T10:00:00Z"}' % d.encode()
    folder = tables(
        spark,
        messages=[(topic, full, ts("2024-01-15T10:00:01"), 1), (topic, bare, ts("2024-01-15T10:00:02"), 2)],
        **registry(),
    )
    (row,) = feed_jobs.upsert_heartbeats(spark, folder).collect()
    assert (row["rssi"], row["free_heap"], row["uptime"], row["min_heap"], row["ntp_sync"]) == (-999, 0, 0, 0, False)
    assert row["reception_time"].replace(tzinfo=dt.timezone.utc) == ts("2024-01-15T10:00:02") or row["reception_time"] == dt.datetime(2024, 1, 15, 10, 0, 2)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_batch_ingest_counts(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    counts = {r[0]: r[1] for r in feed_jobs.batch_ingest(spark, tables_dir).collect()}
    assert counts["rejects"] == feed_jobs.rejected_messages(spark, tables_dir).count()
    assert counts["sensor_data"] == feed_jobs.merged_readings(spark, tables_dir).count()
    assert counts["device_heartbeats"] == feed_jobs.merged_heartbeats(spark, tables_dir).count()


def test_daily_outcomes_add_up_to_all_messages(spark, sf0001):
    from collections import Counter

    from fleetlake.plans import feed_jobs
    from fleetlake.sources import read_messages

    arrivals = read_messages(spark, sf0001).selectExpr("seq", "date(received_at) AS day").distinct().collect()
    day_of = {r["seq"]: r["day"] for r in arrivals}
    wanted = Counter()
    for r in feed_jobs.message_outcomes(spark, sf0001).collect():
        kind = "rejected" if r["outcome"] != "accepted" else "superseded" if r["superseded"] else "accepted"
        wanted[day_of[r["seq"]], r["message_type"], kind] += 1
    rows = feed_jobs.message_outcomes_by_day(spark, sf0001).collect()
    found = {(r["day"], r["message_type"], k): r[k] for r in rows for k in ("accepted", "superseded", "rejected") if r[k]}
    assert found == dict(wanted)
    assert sum(found.values()) == len(day_of)
