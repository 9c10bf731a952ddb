"""Draw documents that resemble a target collection, by hashed importance weights.

Every word falls into a bucket by its CRC-32.  A bucket gains what its share in the target
exceeds its share in the corpus by, in logarithms, and a document weighs the sum over its
words.  Adding Gumbel noise to the weights and taking the highest scores draws without
replacement, in proportion to the weights.

The distinct words of some documents are grouped by length into matrices of bytes, and the
CRCs of a whole group are updated column by column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import documents, in_order, staged
from fleetlake.llm.plain_words import LOWER_ALPHANUMERIC, steps, with_bytes

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = "2024"
# Columns of a matrix; longer words take several rows, joined afterwards.
COLUMNS = 64


def _update(crcs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Take a matrix of bytes up into the CRC register of each row, column by column."""
    for column in np.ascontiguousarray(rows.T):
        crcs = BYTE_CRCS[(crcs ^ column) & 0xFF] ^ (crcs >> np.uint32(8))
    return crcs


def _byte_crcs() -> np.ndarray:
    crcs = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crcs = np.where(crcs & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (crcs >> np.uint32(1))
    return crcs


BYTE_CRCS = _byte_crcs()
# What a full row of zeros makes of each value of each byte of a register.
OVER_ZEROS = [_update(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), np.zeros((256, COLUMNS), np.uint8)) for i in range(4)]


def crc32_rows(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a matrix of bytes."""
    head = rows.shape[1] % COLUMNS
    crcs = _update(np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32), rows[:, :head])
    rest = rows[:, head:].reshape(-1, COLUMNS)
    for part in _update(np.zeros(len(rest), dtype=np.uint32), rest).reshape(len(rows), -1).T:
        moved = [table[(crcs >> np.uint32(8 * i)) & 0xFF] for i, table in enumerate(OVER_ZEROS)]
        crcs = moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ part
    return ~crcs


def word_buckets(words: set[bytes], buckets: int) -> dict[bytes, int]:
    """The bucket of each word, from one matrix for each length."""
    by_length = defaultdict(list)
    for word in words:
        by_length[len(word)].append(word)
    found: dict[bytes, int] = {}
    for length, group in by_length.items():
        rows = np.frombuffer(b"".join(group), dtype=np.uint8).reshape(-1, length)
        found.update(zip(group, (crc32_rows(rows) % np.uint32(buckets)).tolist()))
    return found


def _featurize(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for step in steps(batches):
        words = [(text or b"").translate(LOWER_ALPHANUMERIC).split() for text in step.column("text").to_pylist()]
        bucket = word_buckets(set().union(*words), buckets)
        features = [np.fromiter(map(bucket.__getitem__, own), dtype="<u4", count=len(own)).tobytes() for own in words]
        counts = pa.array([len(own) for own in words], pa.int64())
        yield pa.record_batch([step.column("doc_id"), counts, pa.array(features, pa.binary())], names=["doc_id", "n_features", "features"])


def hashed_words(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_features, features``: the bucket of every word, as little-endian unsigned 32-bit integers."""
    return with_bytes(docs).mapInArrow(partial(_featurize, buckets=buckets), "doc_id long, n_features long, features binary")


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, dtype=np.int64)
    for step in steps(batches):
        total += np.bincount(np.frombuffer(b"".join(step.column("features").to_pylist()), dtype="<u4"), minlength=buckets)
    some = np.flatnonzero(total)
    yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["bucket", "n"])


def _totals(hashed: DataFrame, buckets: int) -> list[int]:
    """How many words each bucket holds over all documents."""
    counted = hashed.select("features").mapInArrow(partial(_count, buckets=buckets), "bucket long, n long")
    found = {r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}  # a number for each bucket
    return [found.get(i, 0) for i in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, rounded down."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    ratios = (((t + 1) * all_corpus) / ((s + 1) * all_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for step in steps(batches):
        weights = [int(gains[np.frombuffer(x, dtype="<u4")].sum()) for x in step.column("features").to_pylist()]
        yield pa.record_batch([step.column("doc_id"), step.column("n_features"), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: str = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``target`` has a ``text`` column.  Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred are drawn and ranked from 1; ``rank`` is null for all others.
    Null and empty texts have no words and weigh nothing.  Repeated rows count and are drawn
    each; a null id hashes like an empty one and loses ties.
    """
    hashed = staged(spark, hashed_words(docs, buckets), "hashed-words")
    wanted = _totals(hashed_words(target.select(F.lit(0).alias("doc_id"), "text"), buckets), buckets)
    gains = bucket_gains(_totals(hashed, buckets), wanted)
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    weighed = hashed.mapInArrow(partial(_weigh, gains=gains), "doc_id long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    )
    eligible = F.col("n_features") >= min_words
    placed = in_order(spark, weighed, [eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "scores")
    drawn = placed.agg(F.floor(percent * F.count_if(eligible) / 100)).first()[0]
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(spark, documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
