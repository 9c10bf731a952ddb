"""The inputs of the packaged jobs: a folder holding one Parquet table per name.

The names are ``messages``, ``sites``, ``devices``, ``sensor_data``, ``device_heartbeats``,
``site_inserts`` and ``device_inserts``.  Jobs that judge time take the instant as an argument,
never from the wall clock, so reruns give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources import read_messages, read_table, spread


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if name == "messages":
        return read_messages(spark, tables_dir)
    return read_table(spark, tables_dir, name)


def judging_input(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed messages, spread over all cores, and the registry they are judged against."""
    return spread(table(spark, tables_dir, "messages")), table(spark, tables_dir, "devices")
