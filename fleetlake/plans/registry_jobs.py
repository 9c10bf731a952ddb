"""Registry jobs: the device-to-site mapping, seeding new sites and devices, integrity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import configure, job_workspace
from fleetlake.operators import registry as G
from fleetlake.plans.inputs import table
from fleetlake.sources import registry_scan as scan


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered device with its site, exactly as stored."""
    configure(spark)
    return scan(table(spark, tables_dir, "devices"))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def seeded_sites(spark: SparkSession, tables_dir: str, run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    sites = table(spark, tables_dir, "sites")
    added, invalid = G.seed_sites(sites, table(spark, tables_dir, "site_inserts"), run_time)
    return sites.unionByName(added), invalid


def seed_sites(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Register the new sites of the insert batch; quarantine invalid batch rows.

    Writes the registry after the insert and the quarantine under the shared job folder
    and returns the registry read back.
    """
    configure(spark)
    root = job_workspace(spark, "seed-sites")
    sites, invalid = seeded_sites(spark, tables_dir, run_time or _now())
    _write(invalid, f"{root}/site_insert_rejects")
    _write(sites, f"{root}/sites")
    return spark.read.parquet(f"{root}/sites")


def seed_devices(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Register the new devices of the insert batch after seeding sites; quarantine invalid rows."""
    configure(spark)
    root = job_workspace(spark, "seed-devices")
    run_time = run_time or _now()
    sites, site_invalid = seeded_sites(spark, tables_dir, run_time)
    _write(site_invalid, f"{root}/site_insert_rejects")
    _write(sites, f"{root}/sites")
    known_sites = spark.read.parquet(f"{root}/sites")
    devices = table(spark, tables_dir, "devices")
    added, invalid = G.seed_devices(devices, table(spark, tables_dir, "device_inserts"), known_sites, run_time)
    _write(invalid, f"{root}/device_insert_rejects")
    _write(devices.unionByName(added), f"{root}/devices")
    return spark.read.parquet(f"{root}/devices")


def check_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending rows per table, rule and column; the rows themselves go to a quarantine."""
    configure(spark)
    root = job_workspace(spark, "integrity")
    violations = G.integrity_violations(
        table(spark, tables_dir, "sites"),
        table(spark, tables_dir, "devices"),
        table(spark, tables_dir, "sensor_data"),
        table(spark, tables_dir, "device_heartbeats"),
    )
    violations.write.mode("errorifexists").partitionBy("table_name", "rule").parquet(f"{root}/violations")
    return G.integrity_summary(spark.read.schema(violations.schema).parquet(f"{root}/violations")).select(
        "table_name", "rule", "column_name", "n_rows"
    )


# Reference SQL (DuckDB dialect) for the registry scan and the integrity summary.
REGISTRY_SCAN_SQL = "SELECT device_mac_addr, site_ref FROM devices"


def _duplicate_sql(table: str, keys: str, label: str) -> str:
    return f"""SELECT '{table}', 'duplicate_key', '{label}', count(*) FROM {table}
       WHERE ({keys}) IN (SELECT ({keys}) FROM {table} GROUP BY {keys} HAVING count(*) > 1)"""


CHECK_INTEGRITY_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    [
        "SELECT 'sites', 'not_null', 'site_ref', count(*) FROM sites WHERE site_ref IS NULL",
        "SELECT 'sites', 'too_long', 'site_ref', count(*) FROM sites WHERE length(site_ref) > 50",
        "SELECT 'sites', 'too_long', 'site_name', count(*) FROM sites WHERE length(site_name) > 255",
        _duplicate_sql("sites", "id", "id"),
        _duplicate_sql("sites", "site_ref", "site_ref"),
        "SELECT 'devices', 'not_null', 'device_mac_addr', count(*) FROM devices WHERE device_mac_addr IS NULL",
        "SELECT 'devices', 'too_long', 'device_mac_addr', count(*) FROM devices WHERE length(device_mac_addr) > 17",
        _duplicate_sql("devices", "id", "id"),
        _duplicate_sql("devices", "device_mac_addr", "device_mac_addr"),
        """SELECT 'devices', 'unknown_parent', 'site_ref', count(*) FROM devices
           WHERE site_ref IS NOT NULL AND site_ref NOT IN (SELECT site_ref FROM sites WHERE site_ref IS NOT NULL)""",
    ]
    + [
        part
        for series in ("sensor_data", "device_heartbeats")
        for part in (
            f"SELECT '{series}', 'not_null', 'time', count(*) FROM {series} WHERE time IS NULL",
            f"SELECT '{series}', 'not_null', 'device_mac_addr', count(*) FROM {series} WHERE device_mac_addr IS NULL",
            f"SELECT '{series}', 'too_long', 'device_mac_addr', count(*) FROM {series} WHERE length(device_mac_addr) > 17",
            _duplicate_sql(series, "device_mac_addr, time", "device_mac_addr,time"),
            f"""SELECT '{series}', 'unknown_parent', 'device_mac_addr', count(*) FROM {series}
                WHERE device_mac_addr IS NOT NULL AND device_mac_addr NOT IN
                      (SELECT device_mac_addr FROM devices WHERE device_mac_addr IS NOT NULL)""",
        )
    ]
) + "\n) AS t(table_name, rule, column_name, n_rows) WHERE n_rows > 0"
