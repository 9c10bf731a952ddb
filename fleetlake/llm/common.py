"""Small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import job_workspace

# Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Hand Python at most 1000 rows at a time: whole texts are large, and both sides hold a batch in memory."""
    rows = int(spark.conf.get(ARROW_ROWS))
    if not 0 < rows <= TEXTS_PER_BATCH:  # zero or less means no limit
        spark.conf.set(ARROW_ROWS, str(TEXTS_PER_BATCH))


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers, from 0, in time proportional to its lines."""
    return bind(
        F.split(text, "\n"),
        lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers), lambda i: F.get(lines, i)), "\n"),
    )


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the folder all executors share, and read back.

    This cuts the lineage: later steps read the files, also after an executor is lost.
    """
    path = job_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_order(spark: SparkSession, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's ``place`` in ``order``, from 1, without gaps.

    The sorted parts are stored with the places within them; only one number for each part
    is added up in a single task.
    """
    within = F.monotonically_increasing_id() % (1 << 33)  # the bits below are the row's number in its part
    sorted_parts = staged(spark, df.orderBy(*order).withColumns({"part": F.spark_partition_id(), "within": within}), name)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sorted_parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    return sorted_parts.join(bases, "part").select(*df.columns, (F.col("base") + F.col("within") + 1).alias("place"))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
