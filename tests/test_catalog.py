"""Catalog jobs: sizes, readable units and SQL views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import catalog
from tests.helpers import ts


@pytest.mark.parametrize(
    "size, text",
    [(0, "0 bytes"), (10239, "10239 bytes"), (10240, "10 kB"), (10751, "10 kB"), (10752, "11 kB"),
     (10484735, "10239 kB"), (10485248, "10 MB"), (10485760, "10 MB"), (5 * 1024**4, "5120 GB"), (20 * 1024**4, "20 TB")],
)
def test_pretty_size(spark, size, text):
    assert spark.range(1).select(catalog.pretty_size(F.lit(size).cast("long"))).first()[0] == text


def test_footprint_matches_file_sizes(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r["table_name"]: r["bytes"] for r in catalog.table_footprint(spark, folder).collect()}
    for name in catalog.STORED_TABLES:
        assert got[name] == os.path.getsize(f"{folder}/{name}.parquet")
    assert got["total"] == sum(got[n] for n in catalog.STORED_TABLES)


def test_sql_views_are_queryable(spark, data_root):
    folder = str(data_root / "sf0.01")
    counts = {r["name"]: r["row_count"] for r in catalog.sql_views(spark, folder, as_of=ts("2024-01-15T12:00:00")).collect()}
    assert counts["sensor_data"] == spark.read.parquet(f"{folder}/sensor_data.parquet").count()
    assert counts["latest_sensor_readings"] == spark.sql("SELECT COUNT(DISTINCT device_mac_addr) FROM sensor_data").first()[0]
