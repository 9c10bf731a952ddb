"""Small hand-built inputs for the edge-case tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import SparkSession

from fleetlake import schemas

UTC = dt.timezone.utc


def mac(n: int) -> str:
    """Test MAC address number ``n``: 02:00:00 followed by three bytes of ``n``."""
    return "02:00:00:" + ":".join(f"{(n >> s) & 0xFF:02X}" for s in (16, 8, 0))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def reading(device: str, **fields) -> bytes:
    body = {"device_id": device, "temperature": 21.5, "humidity": 40, "timestamp": "2024-01-15T10:00:00Z"}
    body.update(fields)
    return json.dumps({k: v for k, v in body.items() if v is not ...}).encode()


def heartbeat(device: str, **fields) -> bytes:
    body = {
        "device_id": device,
        "rssi": -60,
        "free_heap": 180000,
        "uptime": 3600,
        "min_heap": 170000,
        "ntp_sync": True,
        "timestamp": "2024-01-15T10:00:00Z",
    }
    body.update(fields)
    return json.dumps({k: v for k, v in body.items() if v is not ...}).encode()


def tables(spark: SparkSession, **rows) -> str:
    """A folder of test tables; tables not given are written empty."""
    folder = tempfile.mkdtemp(prefix="fleetlake-case-")
    for name, schema in schemas.TABLES.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def registry(n_sites: int = 4) -> dict:
    """Sites SITE_001..; devices mac(10)..mac(13) with a site each and mac(14) without."""
    created = ts("2023-01-01T00:00:00")
    sites = [(i, f"SITE_{i:03d}", f"Site {i}", None, created, created) for i in range(1, n_sites + 1)]
    devices = [(i, mac(9 + i), f"SITE_{i:03d}", created, created) for i in range(1, 5)]
    devices.append((5, mac(14), None, created, created))
    return {"sites": sites, "devices": devices}
