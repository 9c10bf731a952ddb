"""Turn a folder of documents into packed training sequences, stage by stage.

``run`` applies the stages in order.  Each one reads what its predecessor wrote and returns
the documents it keeps, with the columns they came with; the last one returns where every
piece of every remaining document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import staged
from fleetlake.llm.graded_quality import MIN_TAIL, labelled_model, tail_probabilities
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.repeated_lines import without_repeated_lines
from fleetlake.llm.repeated_passages import without_repeated_passages


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that reach the top grade probably enough; texts without words go."""
    model = labelled_model(spark, docs, tables_dir)
    top = F.element_at(tail_probabilities(spark, model, F.col("text")), -1)
    return docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).where(top >= MIN_TAIL)


def _with_words(docs: DataFrame) -> DataFrame:
    """Documents that editing left some words, with their new length."""
    left = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one holds."""
    return _with_words(without_repeated_lines(spark, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Ids may be missing or repeat, so rows get a stored number in their order, missing ones last.
    """
    rows = docs.select(F.struct("*").alias("row")).orderBy(F.col("row.doc_id").asc_nulls_last())
    numbered = staged(spark, rows.withColumn("number", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(spark, numbered.select(F.col("number").alias("doc_id"), "row.text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("number"))
    return numbered.join(kept, "number", "left_semi").select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return _with_words(without_repeated_passages(spark, docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of at most 1024 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
