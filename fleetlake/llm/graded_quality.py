"""Ordinal quality classifier: a cumulative-link regression on hashed text features.

Ratings are grades 0..K.  One weight vector over hashed words gives a score; K ordered
thresholds cut the score line into grades: ``P(grade >= k) = sigmoid(score - threshold_k)``.
The model is fitted on a bounded sample of rated documents and applied to all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import bound_batches, documents

BUCKETS = 1 << 18
# Rated documents used for fitting, chosen by a hash of their id; all of them if there are fewer.
SAMPLE_DOCUMENTS = 4_000
MIN_TAIL = 0.7
# Letters, and what is written around them, are separate features; words count by their beginning.
TOKEN = r"\p{L}+|[^\p{L}\s]+"
STEM_LETTERS = 5
# A feature of fewer sampled documents has no weight.
MIN_DOCUMENTS = 5


def features(text: Column) -> Column:
    """Hash buckets of the tokens of a text, in order and with repeats; none for a null text."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(F.substring(t, 1, STEM_LETTERS)), F.lit(BUCKETS)).cast("int"))


def _values(owner: np.ndarray, counts: np.ndarray, n_documents: int) -> np.ndarray:
    """How much each distinct token of a document weighs in: the logarithm of one plus its count, scaled to unit length."""
    value = np.log1p(counts)
    return value / np.sqrt(np.bincount(owner, weights=value**2, minlength=n_documents))[owner]


def _distinct(buckets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document numbers, buckets and values of the distinct tokens of some documents."""
    sizes = np.fromiter(map(len, buckets), dtype=np.int64, count=len(buckets))
    owner = np.repeat(np.arange(len(buckets), dtype=np.int64), sizes)
    joined = np.concatenate(buckets) if len(buckets) else np.empty(0, dtype=np.int32)
    owner *= BUCKETS
    owner += joined
    keys, counts = np.unique(owner, return_counts=True)
    owner, bucket = keys // BUCKETS, keys % BUCKETS
    return owner, bucket, _values(owner, counts, len(buckets))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class GradedModel:
    """Shared weights and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, buckets: list[np.ndarray]) -> np.ndarray:
        """``P(grade >= k)`` for k = 1..K, a row for each document."""
        owner, bucket, value = _distinct(buckets)
        score = np.bincount(owner, weights=value * self.weights[bucket], minlength=len(buckets))
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def _telling(owner: np.ndarray, bucket: np.ndarray, best: np.ndarray) -> np.ndarray:
    """For each bucket the squared log ratio of its shares of the two kinds of documents, with its sign."""
    every = np.bincount(bucket, minlength=BUCKETS)
    in_best = np.bincount(bucket, weights=best[owner], minlength=BUCKETS)
    ratio = np.log((every - in_best + 1) / ((~best).sum() + 2)) - np.log((in_best + 1) / (best.sum() + 2))
    return np.where(every >= MIN_DOCUMENTS, np.sign(ratio) * ratio**2, 0.0)


def fit(
    owner: np.ndarray, bucket: np.ndarray, value: np.ndarray, grades: np.ndarray, top: int, steps: int = 200, rate: float = 0.15, decay: float = 1e-5
) -> GradedModel:
    """Maximum likelihood by Adam steps on the whole sample.

    The first three say which document holds which bucket, and by how much it weighs in.
    Features weigh in by the squared log ratio of how often they occur below and in the top
    grade, so a rare but telling word counts for more than many indifferent ones.
    Thresholds are the first one plus positive gaps, so they stay ordered.
    """
    scale = _telling(owner, bucket, grades == top)
    value = value * scale[bucket]
    n = max(len(grades), 1)
    params = [np.zeros(BUCKETS), np.array([-1.0] + [0.5] * (top - 1))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    for step in range(1, steps + 1):
        weights, raw = params
        gaps = np.concatenate([raw[:1], np.exp(raw[1:])])
        edges = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        score = np.bincount(owner, weights=value * weights[bucket], minlength=len(grades))
        low, high = _sigmoid(score - edges[grades]), _sigmoid(score - edges[grades + 1])
        # d log P / d edge, with P(grade) = low - high; the slope of a sigmoid is s (1 - s).
        chance = np.maximum(low - high, 1e-9)
        by_low = np.where(grades > 0, -low * (1 - low), 0) / chance
        by_high = np.where(grades < top, high * (1 - high), 0) / chance
        by_score = -(by_low + by_high)
        by_edge = np.bincount(grades, weights=by_low, minlength=top + 1)[1:] + np.bincount(grades + 1, weights=by_high, minlength=top + 2)[1 : top + 1]
        by_gap = np.cumsum(by_edge[::-1])[::-1]
        gradient = [
            -np.bincount(bucket, weights=value * by_score[owner], minlength=BUCKETS) / n + decay * weights,
            -by_gap * np.concatenate([[1.0], gaps[1:]]) / n,
        ]
        for p, g, (m, v) in zip(params, gradient, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    gaps = np.concatenate([params[1][:1], np.exp(params[1][1:])])
    return GradedModel((params[0] * scale).astype(np.float32), np.cumsum(gaps))


def fit_graded_model(docs: DataFrame, ratings: DataFrame, top: int, sample: int = SAMPLE_DOCUMENTS) -> GradedModel:
    """Fit on at most ``sample`` documents rated in ``ratings`` (``doc_id, grade`` from 0 to ``top``).

    Spark counts the tokens of their whole texts; the driver gets a row for each distinct one.
    Rows that repeat an id count as one document.
    """
    rated = ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, top)).select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = rated.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", F.explode_outer(features(F.col("text"))).alias("bucket"))
    counts = tokens.groupBy("doc_id", "grade", "bucket").count().toArrow().sort_by([("doc_id", "ascending"), ("bucket", "ascending")])
    _, first, owner = np.unique(counts["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    grades = counts["grade"].to_numpy()[first].astype(np.int64)
    some = counts["bucket"].is_valid().to_numpy()  # a document without tokens has one row without a bucket
    owner, bucket, n = owner[some], counts["bucket"].fill_null(0).to_numpy()[some], counts["count"].to_numpy()[some]
    return fit(owner, bucket, _values(owner, n, len(grades)), grades, top)


def tail_probabilities(spark: SparkSession, model: GradedModel, text: Column) -> Column:
    """``P(grade >= k)`` for k = 1..K as an array column."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # one megabyte, whatever the corpus

    @F.pandas_udf("array<double>")
    def score(buckets: pd.Series) -> pd.Series:
        parts = [shared.value.tails(list(buckets[at : at + 256])) for at in range(0, len(buckets), 256)]
        return pd.Series([row for part in parts for row in part], index=buckets.index)

    return score(features(text))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: 2 for good and harmless, one less for each flaw."""
    grade = F.when(F.col("quality") > 0, 1).otherwise(0) + F.when(F.col("toxic") > 0, 0).otherwise(1)
    return labels.where("quality IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), grade.alias("grade"))


TOP_GRADE = 2


def grade_documents(spark: SparkSession, docs: DataFrame, model: GradedModel, min_tail: float = MIN_TAIL) -> DataFrame:
    """``doc_id, expected_grade, top_probability, kept`` for every row of ``docs``.

    ``kept`` selects documents that reach the top grade with probability ``min_tail`` or more.
    Null and empty texts have no features: their score is 0, and they are never kept.
    """
    tails = tail_probabilities(spark, model, F.col("text").cast("string"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("some"), tails.alias("tails"))
    top = F.element_at("tails", -1)
    return rows.select(
        "doc_id",
        F.aggregate("tails", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        top.alias("top_probability"),
        (F.col("some") & (top >= min_tail)).alias("kept"),
    )


def labelled_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> GradedModel:
    return fit_graded_model(docs, ratings_from_labels(spark.read.parquet(f"{tables_dir}/labels.parquet")), TOP_GRADE)


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents graded by a model fitted on the labelled ones."""
    docs = documents(spark, tables_dir)
    return grade_documents(spark, docs, labelled_model(spark, docs, tables_dir))
