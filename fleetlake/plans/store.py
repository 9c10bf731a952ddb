"""Day-partitioned Parquet layout of the stored series and rollups.

A table is a folder with one ``day=YYYY-MM-DD`` sub-folder per UTC day.  Before a write Spark
rebalances the rows by day: small days share a task, and a large one is split into files of
an even size, however much the table grows.  Readers add a ``day`` predicate to their time
filter so only the needed folders are listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from fleetlake import schemas
from fleetlake.functions.timestamps import utc_day, utc_instant

DAY = "day"


def stored_schema(series: str) -> StructType:
    """Schema of a stored series: its columns, ``seq`` of the message a row came with, and ``day``."""
    return StructType([*schemas.SERIES_SCHEMAS[series].fields, StructField("seq", LongType()), StructField(DAY, DateType())])


def with_day(df: DataFrame, time_col: str = "time") -> DataFrame:
    return df.withColumn(DAY, utc_day(F.col(time_col)))


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rebalanced by day and sorted within each task, ready for a day write; ``df`` is evaluated once."""
    return df.hint("rebalance", F.col(DAY)).sortWithinPartitions(DAY, *keys)


def append_days(df: DataFrame, path: str, keys: list[str]) -> None:
    """Add the rows of ``df`` (which has ``day``) to ``path``; no file that is there is touched."""
    clustered(df, keys).write.mode("append").partitionBy(DAY).parquet(path)


def write_days(df: DataFrame, path: str, keys: list[str], whole: bool = False) -> None:
    """Write ``df`` (which has ``day``) into ``path``, replacing only the days it holds.

    With ``whole`` the table is written anew, and Spark marks it as finished with ``_SUCCESS``.
    """
    (
        clustered(df, keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned table with its fixed schema; empty when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def time_range(df: DataFrame, t_from, t_to, time_col: str = "time") -> DataFrame:
    """Rows with ``t_from <= time < t_to``, with the matching ``day`` predicate for pruning."""
    lo, hi = utc_instant(t_from), utc_instant(t_to)
    return df.where(
        (F.col(DAY) >= F.lit(lo.date())) & (F.col(DAY) <= F.lit(hi.date()))
        & (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))
    )


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _located(spark, path)
    return bool(files.exists(target))


def delete_days_before(spark: SparkSession, path: str, first_kept) -> None:
    """Delete the ``day=`` folders of a table that lie before ``first_kept``."""
    files, target = _located(spark, path)
    for status in files.listStatus(target) if files.exists(target) else []:
        name, _, day = status.getPath().getName().partition("=")
        if name == DAY and day < first_kept.isoformat():
            files.delete(status.getPath(), True)


def select_series(df: DataFrame, series: str) -> DataFrame:
    """The public columns of a series, in their declared order."""
    return df.select(*[f.name for f in schemas.SERIES_SCHEMAS[series].fields])
