"""Registry maintenance: seeding sites and devices, and integrity checks of all tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Column length limits of the registry and series schemas, in characters.
SITE_REF_MAX = 50
SITE_NAME_MAX = 255
MAC_MAX = 17


def _first_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row with the smallest ``line_no`` for each value of ``key``."""
    order = Window.partitionBy(key).orderBy(F.col("line_no").asc())
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def _new_ids(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Give new rows distinct ids above every existing id, in batch-line order.

    ``line_no`` is unique within a batch, so ``max(id) + line_no - min(line_no) + 1`` is
    distinct and needs no global sort or single-task numbering.
    """
    top = existing.agg(F.max("id")).first()[0] or 0
    first = rows.agg(F.min("line_no")).first()[0] or 0
    return rows.withColumn("id", F.lit(top) + F.col("line_no") - F.lit(first) + 1)


def site_insert_problems(inserts: DataFrame) -> DataFrame:
    """Site batch rows that break a rule, with the first broken rule as ``reason``."""
    reason = (
        F.when(F.col("site_ref").isNull(), F.lit("null_site_ref"))
        .when(F.length("site_ref") > SITE_REF_MAX, F.lit("site_ref_too_long"))
        .when(F.length("site_name") > SITE_NAME_MAX, F.lit("site_name_too_long"))
    )
    return inserts.withColumn("reason", reason)


def seed_sites(sites: DataFrame, inserts: DataFrame, run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Sites to append and invalid batch rows.

    Valid rows whose exact ``site_ref`` is not registered are inserted, the first line of
    each ref only.  Existing sites are never changed.
    """
    judged = site_insert_problems(inserts)
    invalid = judged.where(F.col("reason").isNotNull())
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    fresh = _first_per_key(valid, "site_ref").join(sites.select("site_ref"), "site_ref", "left_anti")
    stamp = F.lit(run_time)
    added = _new_ids(fresh, sites).select(
        "id", "site_ref", "site_name", "description", stamp.alias("created_at"), stamp.alias("updated_at")
    )
    return added, invalid


def device_insert_problems(inserts: DataFrame, known_sites: DataFrame) -> DataFrame:
    """Device batch rows that break a rule, with the first broken rule as ``reason``."""
    refs = known_sites.select(F.col("site_ref").alias("_known")).distinct()
    judged = inserts.join(refs, inserts["site_ref"] == refs["_known"], "left")
    reason = (
        F.when(F.col("device_mac_addr").isNull(), F.lit("null_device_mac_addr"))
        .when(F.length("device_mac_addr") > MAC_MAX, F.lit("device_mac_addr_too_long"))
        .when(F.col("site_ref").isNotNull() & F.col("_known").isNull(), F.lit("unknown_site"))
    )
    return judged.withColumn("reason", reason).drop("_known")


def seed_devices(
    devices: DataFrame, inserts: DataFrame, known_sites: DataFrame, run_time: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Devices to append and invalid batch rows; a registered device keeps its row and site."""
    judged = device_insert_problems(inserts, known_sites)
    invalid = judged.where(F.col("reason").isNotNull())
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    fresh = _first_per_key(valid, "device_mac_addr").join(
        devices.select("device_mac_addr"), "device_mac_addr", "left_anti"
    )
    stamp = F.lit(run_time)
    added = _new_ids(fresh, devices).select(
        "id", "device_mac_addr", "site_ref", stamp.alias("created_at"), stamp.alias("updated_at")
    )
    return added, invalid


def _violations(rows: DataFrame, table: str, columns: list[str], broken: Column) -> DataFrame:
    """One row for each rule in ``broken``, an array of ``(rule, column_name)``, with the row as JSON."""
    return rows.withColumn("_broken", F.explode(broken)).select(
        F.lit(table).alias("table_name"), "_broken.rule", "_broken.column_name", F.to_json(F.struct(*columns)).alias("row")
    )


def _named(rule: str, column: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _row_rules(
    df: DataFrame, table: str, required: list[str], limits: dict[str, int], child: str | None = None, parents: DataFrame | None = None
) -> DataFrame:
    """Not-null, length and foreign-key violations of a table, found in one pass over it.

    ``parents`` has one column, the values that ``child`` may have.
    """
    rules = [F.when(F.col(c).isNull(), _named("not_null", c)) for c in required]
    rules += [F.when(F.length(c) > most, _named("too_long", c)) for c, most in limits.items()]
    rows = df
    if child is not None:
        known = parents.toDF("_parent").where("_parent IS NOT NULL").distinct()
        rows = df.join(known, F.col(child) == F.col("_parent"), "left")
        rules.append(F.when(F.col(child).isNotNull() & F.col("_parent").isNull(), _named("unknown_parent", child)))
    return _violations(rows, table, df.columns, F.array_compact(F.array(*rules)))


def _duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Every row whose key occurs more than once, identical copies included."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return _violations(df.join(repeated, keys, "left_semi"), table, df.columns, F.array(_named("duplicate_key", ",".join(keys))))


def integrity_violations(
    sites: DataFrame, devices: DataFrame, readings: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Offending rows of the schema's not-null, length, unique and foreign-key rules.

    One row per offending row and rule: ``table_name``, ``rule``, ``column_name`` and the
    row as JSON.  Nothing is repaired.
    """
    mac, registered = "device_mac_addr", devices.select("device_mac_addr")
    checks = [
        _row_rules(sites, "sites", ["site_ref"], {"site_ref": SITE_REF_MAX, "site_name": SITE_NAME_MAX}),
        _duplicates(sites, "sites", ["id"]),
        _duplicates(sites, "sites", ["site_ref"]),
        _row_rules(devices, "devices", [mac], {mac: MAC_MAX}, "site_ref", sites.select("site_ref")),
        _duplicates(devices, "devices", ["id"]),
        _duplicates(devices, "devices", [mac]),
    ]
    for name, series in (("sensor_data", readings), ("device_heartbeats", heartbeats)):
        checks.append(_row_rules(series, name, ["time", mac], {mac: MAC_MAX}, mac, registered))
        checks.append(_duplicates(series, name, [mac, "time"]))
    return reduce(DataFrame.unionByName, checks)


def integrity_summary(violations: DataFrame) -> DataFrame:
    """Offending rows per table, rule and column."""
    return violations.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("n_rows"))
