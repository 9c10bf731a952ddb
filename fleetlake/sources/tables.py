"""Fixed-schema readers.

Every table is read with its declared schema, so nothing is inferred from the files and a
malformed file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed message envelopes as a batch: one row per landed copy, bytes untouched."""
    return read_table(spark, tables_dir, "messages")


def spread(messages: DataFrame) -> DataFrame:
    """Landed messages in at least one part per core.

    Judging a message costs far more than moving it.  A feed that lands in many files or row
    groups is read in enough parts as it is and passes through; only a smaller one is dealt out.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages if messages.rdd.getNumPartitions() >= cores else messages.repartition(cores)


def stream_messages(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landed message envelopes as a file stream with the fixed messages schema.

    ``file_glob`` selects the message files inside ``landing_dir``; each new file is picked
    up once, in any order, and its rows are passed on unchanged.
    """
    reader = (
        spark.readStream.schema(schemas.MESSAGES)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def registry_scan(devices: DataFrame) -> DataFrame:
    """The device-to-site mapping ingestion checks against, exactly as stored."""
    return devices.select("device_mac_addr", "site_ref")
