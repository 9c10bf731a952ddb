"""Approximate nearest neighbours by cross-polytope hashing, reranked exactly.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns each
unit vector; its hash is the signed axis it lies nearest to.  Several rotations give several
tables.  A query looks into its best few axes of each table and compares itself with what it
finds there.  Both sides of a bucket are cut into blocks of bounded size, so no task holds a large one.
Queries that find too few that way are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import staged

TABLES, PROBES = 6, 16
BLOCK = 2_000
ROUNDING = 14  # decimals of a cosine beyond which its matrix product is not exact
VECTOR = "array<double>"


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a normalised Hadamard transform, seeded by the table."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(table)).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned *= flips
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first; axis + size if negative."""
    turned = rotate(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _hash(batches: Iterator[pa.RecordBatch], tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):  # vectors of one length at a time
            rows = batch.filter(pa.array(sizes == size))
            vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size)
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = np.concatenate([nearest_axes(unit, t, probes) + t * 4 * max(size, 1) for t in range(tables)], axis=1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).astype(np.int32)), keys.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.record_batch([rows.column("node"), rows.column("vector"), lists], names=["node", "vector", "buckets"])


def _best(own: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of one block; equal cosines go to the smaller ids."""
    if own.empty or others.empty:
        return pd.DataFrame({"query": [], "node": []}).astype("int64")
    others = others.sort_values("other")
    q, v = np.stack(own["vector"]), np.stack(others["of_other"])
    q, v = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (q, v))
    near = np.argsort(-(q @ v.T).round(ROUNDING), axis=1, kind="stable")[:, :k]
    return pd.DataFrame({"query": np.repeat(own["node"].to_numpy(), near.shape[1]), "node": others["other"].to_numpy()[near.reshape(-1)]})


def _among_all(asking: DataFrame, vectors: DataFrame, k: int, block: int) -> DataFrame:
    """``query, node``: candidates for the ``k`` nearest of all vectors, block by block.

    Both tables have ``node, vector``; only vectors of one length are compared.
    """

    def dealt(df: DataFrame, name: str) -> DataFrame:
        blocks = df.agg(F.greatest(F.ceil(F.count("*") / block), F.lit(1)).cast("int").alias(f"{name}s"))
        return df.withColumn("size", F.size("vector")).crossJoin(F.broadcast(blocks)).withColumn(name, F.pmod(F.xxhash64("node"), F.col(f"{name}s")).cast("int"))

    def every(df: DataFrame, name: str) -> DataFrame:
        blocks = df.select(f"{name}s").limit(1)
        return blocks.select(F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name))

    own, others = dealt(asking, "part"), dealt(vectors, "block")
    places = ["size", "part", "block"]
    left = own.crossJoin(F.broadcast(every(others, "block"))).select(*places, "node", "vector")
    right = others.crossJoin(F.broadcast(every(own, "part"))).select(*places, F.col("node").alias("other"), F.col("vector").alias("of_other"))
    return (
        left.groupBy(*places)
        .cogroup(right.groupBy(*places))
        .applyInPandas(lambda a, b: _best(a, b, k), "query long, node long")
    )


def nearest_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    every: int = 50,
    k: int = 5,
    tables: int = TABLES,
    probes: int = PROBES,
    block: int = BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found by cosine for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows whose id is divisible
    by ``every``.  Each gets ``k`` answers, or all others if there are fewer.  Equal vectors
    are searched once and share one entry, of which the smallest ids answer.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do null ids; only vectors of one length are compared.
    Rows that repeat an id and its vector count once.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(VECTOR).alias("vector"))
    rows = rows.where("vec_id IS NOT NULL").where(usable).withColumn("high", F.xxhash64("vector"))
    rows = rows.withColumn("low", F.xxhash64(F.lit(1), "vector"))
    rows = staged(spark, rows, "vectors")

    # Classes of equal vectors, each with the k + 1 smallest ids (one may be the query itself).
    ids = rows.select("high", "low", "vec_id").distinct()
    slices = ids.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    some = Window.partitionBy("high", "low", "slice").orderBy("vec_id")
    few = slices.withColumn("n", F.row_number().over(some)).where(F.col("n") <= k + 1)
    members = few.groupBy("high", "low").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("members"))
    members = members.withColumn("node", F.col("members")[0])
    classes = rows.join(members.select("high", "low", "node"), ["high", "low"])
    only = classes.where("vec_id = node").select("node", "vector").dropDuplicates(["node"])
    queries = classes.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query"), "node").distinct()
    queries = staged(spark, queries, "queries")

    hashed = staged(spark, only.mapInArrow(partial(_hash, tables=tables, probes=probes), f"node long, vector {VECTOR}, buckets array<int>"), "buckets")
    home = F.explode(F.transform(F.sequence(F.lit(0), F.lit(tables - 1)), lambda t: F.get("buckets", t * probes)))
    indexed = hashed.select(F.col("node").alias("other"), F.col("vector").alias("of_other"), home.alias("bucket"))
    asking = hashed.join(queries.select("node").distinct(), "node").select("node", "vector", F.explode("buckets").alias("bucket"))

    def cuts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / block).cast("int").alias(name))

    def every_one(name: str):
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    grid = staged(spark, cuts(indexed, "blocks").join(cuts(asking, "parts"), "bucket"), "grid")  # buckets that are asked for
    stored = indexed.join(grid, "bucket").withColumn("block", F.pmod(F.xxhash64("other"), F.col("blocks"))).withColumn("part", every_one("parts"))
    asking = asking.join(grid, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).withColumn("block", every_one("blocks"))
    places = ["bucket", F.col("block").cast("int").alias("block"), F.col("part").cast("int").alias("part")]
    keys = ["bucket", "block", "part"]
    found = (
        asking.select(*places, "node", "vector")
        .groupBy(*keys)
        .cogroup(stored.select(*places, "other", "of_other").groupBy(*keys))
        .applyInPandas(lambda own, others: _best(own, others, k + 1), "query long, node long")
        .distinct()
    )
    found = found.unionByName(queries.select(F.col("node").alias("query"), "node").distinct()).distinct()

    # Exact cosine on the original vectors, in one fixed order of summation.
    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    one = only.select(F.col("node").alias("query"), F.col("vector").alias("a"))
    score = dot("a", "b") / (F.sqrt(dot("a", "a")) * F.sqrt(dot("b", "b")))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))

    def answers(asked: DataFrame, found: DataFrame) -> DataFrame:
        scored = found.join(one, "query").join(only.withColumnRenamed("vector", "b"), "node").select(F.col("query").alias("own"), "node", score.alias("score"))
        return (
            asked.select("query", F.col("node").alias("own"))
            .join(scored, "own")
            .join(members.select("node", "members"), "node")
            .select("query", "score", F.explode("members").alias("vec_id"))
            .where("query <> vec_id")
            .withColumn("rank", place)
            .where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
        )

    near = staged(spark, answers(queries, found), "answers")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("query"))
    short = staged(spark, queries.join(full, "query", "left_anti"), "short")
    if short.isEmpty():
        return near
    asking = only.join(short.select("node").distinct(), "node", "left_semi")
    exact = answers(short, _among_all(asking, only, k + 1, block))
    return near.join(short.select(F.col("query").alias("query_id")), "query_id", "left_anti").unionByName(exact)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
