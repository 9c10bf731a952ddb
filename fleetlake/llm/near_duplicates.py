"""Near-duplicate documents by circulant MinHash, with exact Jaccard verification.

A document is its set of distinct word shingles.  One mixing permutation scatters the
shingles over the ring of 32-bit numbers; a second one, applied to the ring shifted by k
places, gives the k-th signature coordinate.  Coordinates are banded; documents that share
a band are candidates, and links are confirmed on the full sets.

Equal sets form one class at once.  In each band every class is compared with one leader,
so a group of copies costs as many comparisons as it has members.  What the leaders leave
unconnected inside a band is compared with other leaders, as long as that halves the open
pairs each time.  The last few are compared pair by pair.  Where many stay open, as among
pages of one template, only sets that share one of their rarest shingles are compared,
which similar sets always do.  A pair is passed over only if its odd sketches prove it too
different: they hold, for each of 1024 slots, whether an odd number of the set's shingles
falls there, so two sets differ in at least as many shingles as their sketches do in bits.
No link between candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import bind, bound_batches, documents, staged, words
from fleetlake.llm.components import connected_components

BANDS, ROWS = 32, 6  # a pair at similarity 0.8 shares no band with probability 0.00006
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STEP = 1 << 20  # shingles hashed at a time
SKETCH_WORDS = 16  # of 64 bits each
SIGNATURE = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, sketch array<long>"


def shingles(text: Column, size: int) -> Column:
    """Distinct hashed shingles of ``size`` words; all words as one if there are fewer."""
    lowered = F.translate(text, UPPER, LOWER)

    def cut(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]),
        )
        return F.when(F.size(w) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>"))

    return bind(words(lowered), cut)


def _mix(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(a)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(b)
    return x ^ (x >> np.uint32(16))


def _mix64(x: np.ndarray, a: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(a)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of consecutive non-empty sets; one row for each coordinate."""
    scattered = _mix((hashes ^ (hashes >> np.uint64(32))).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    out = np.empty((coordinates, len(starts)), dtype=np.uint32)
    for k in range(coordinates):
        out[k] = np.minimum.reduceat(_mix(scattered + np.uint32(k), 0x21F0AAAD, 0xD35A2D97), starts)
    return out


def odd_sketches(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Parity of the number of hashes in each slot; one row of 64-bit words for each set."""
    mixed = _mix64(hashes, 0xD6E8FEB86659FD93)
    bits = np.uint64(1) << (mixed & np.uint64(63))
    word = (mixed >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    out = np.empty((len(starts), SKETCH_WORDS), dtype=np.uint64)
    for k in range(SKETCH_WORDS):
        out[:, k] = np.bitwise_xor.reduceat(np.where(word == k, bits, np.uint64(0)), starts)
    return out


def _sign(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:  # some documents at a time, at least one
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP, side="right")))
            yield _sign_step(batch.slice(at, stop - at), bands, rows)
            at = stop


def _sign_step(batch: pa.RecordBatch, bands: int, rows: int) -> pa.RecordBatch:
    sets = batch.column(1)
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = sets.flatten().to_numpy().view(np.uint64)
    some = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[some]
    digest = np.zeros((2, len(sizes)), dtype=np.uint64)
    keys = np.zeros((int(some.sum()), bands), dtype=np.uint64)
    odd = np.zeros((len(sizes), SKETCH_WORDS), dtype=np.uint64)
    if len(starts):
        odd[some] = odd_sketches(hashes, starts)
        for i, factor in enumerate((0x94D049BB133111EB, 0x9E3779B97F4A7C15)):
            digest[i, some] = np.add.reduceat(_mix64(hashes, factor), starts)
        for k, row in enumerate(signatures(hashes, starts, bands * rows)):
            band = keys[:, k // rows]
            keys[:, k // rows] = _mix64(band * np.uint64(31) + row + np.uint64(k + 1), 0x94D049BB133111EB)
    offsets = np.concatenate([[0], np.cumsum(np.where(some, bands, 0))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
    slots = np.arange(0, odd.size + 1, SKETCH_WORDS, dtype=np.int32)
    sketches = pa.ListArray.from_arrays(pa.array(slots), pa.array(odd.reshape(-1).view(np.int64)))
    columns = [batch.column(0), pa.array(sizes), *[pa.array(x.view(np.int64)) for x in digest], lists, sketches]
    return pa.record_batch(columns, names=["doc_id", "n_shingles", "set_high", "set_low", "bands", "sketch"])


def _maybe_similar(one: str, other: str, percent: int) -> Column:
    """False only for sets that differ too much; both have ``n_shingles`` and ``sketch``."""
    differing = sum(F.bit_count(F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k])) for k in range(SKETCH_WORDS))
    return differing * (100 + percent) <= (F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")) * (100 - percent)


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` of different components that may be similar; none that is similar is missing.

    ``sets`` has ``node, component, hashes``.  All sets list their shingles in one order, rarest
    first.  The first one that two similar sets share stands early in both lists, and even
    earlier in the shorter one, so only those beginnings are joined.  What a template gives to
    all its pages comes late in every list and never meets.
    """
    listed = sets.select("node", "component", F.size("hashes").alias("n"), F.explode("hashes").alias("shingle"))
    rarest_first = Window.partitionBy("node").orderBy("held", "shingle")
    ranked = listed.join(listed.groupBy("shingle").agg(F.count("*").alias("held")), "shingle")
    early = ranked.withColumn("place", F.row_number().over(rarest_first)).where(f"place <= n * {100 - percent} div 100 + 1")

    # Members of a shingle's largest component meet all others, but not each other.
    sizes = early.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("members", "component")).alias("largest"), F.count("*").alias("parts"))
    early = early.join(largest.where("parts > 1"), "shingle").withColumn("inside", F.col("component") == F.col("largest.component"))
    very_early = early.where(f"place <= n * {100 - percent} div {100 + percent} + 1")
    x = very_early.withColumn("side", F.explode(F.expr("IF(inside, array(1), array(0, 1))"))).alias("x")
    y = early.withColumn("side", F.expr("IF(inside, 0, 1)")).alias("y")

    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.side") == F.col("y.side"))
    shorter_first = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1  # shingles they can still share
    enough = left * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    apart = F.col("x.component") != F.col("y.component")
    return x.join(y, meet & apart & shorter_first & enough).selectExpr("x.node AS u", "y.node AS v").distinct()


def _similar(spark: SparkSession, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose full sets are similar enough."""
    one, other = (sets.select(F.col("node").alias(x), F.col("hashes").alias(f"of_{x}")) for x in "uv")
    joined = pairs.join(one, "u").join(other, "v")
    shared = F.size(F.array_intersect("of_u", "of_v"))
    total = F.size("of_u") + F.size("of_v")
    return joined.where(100 * shared >= percent * (total - shared)).select("u", "v")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document with that id.  Null, empty and blank texts have no shingles and no links.  Rows
    that repeat an id with an equal text are all kept or none; a null id is never kept when
    a document with an id is in its group.
    """
    bound_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = texts.select("doc_id", shingles(F.col("text"), shingle_size).alias("hashes"))
    signed = staged(spark, hashed.mapInArrow(partial(_sign, bands=bands, rows=rows), SIGNATURE), "signatures")

    key = ["set_high", "set_low", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    first = signed.join(classes, key).where("doc_id = node").dropDuplicates(["node"])
    in_band = staged(spark, first.select("node", "n_shingles", F.explode("bands").alias("band")), "bands")

    shared = in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    in_band = staged(spark, in_band.join(shared, "band"), "shared-bands")
    wanted = in_band.select(F.col("node").alias("doc_id")).distinct()
    texts = texts.join(wanted, "doc_id").dropDuplicates(["doc_id"])
    sets = staged(spark, texts.select(F.col("doc_id").alias("node"), shingles(F.col("text"), shingle_size).alias("hashes")), "sets")

    sketches = staged(spark, first.join(wanted, "doc_id").select("node", "n_shingles", "sketch"), "sketches")
    in_band = in_band.select("node", "band", F.col("node").alias("component"))

    links = spark.createDataFrame([], "u long, v long")
    components, turn, open_before = None, 0, None
    while True:
        # Bands that still join several components, with a leader that changes each turn.
        order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
        lead = F.min(F.struct(order.alias("o"), "node", "component"))
        mixed = (
            in_band.groupBy("band")
            .agg(lead.alias("lead"), F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n"))
            .where("a <> b")
        )
        state = mixed.agg(F.count("*").alias("bands"), F.sum(F.col("n") * F.col("n")).alias("pairs"), F.sum("n").alias("rows")).first()
        if not state["bands"]:
            break
        few = turn > 0 and state["pairs"] <= 16 * state["rows"]
        slow = turn > 0 and 2 * state["pairs"] > open_before
        open_before = state["pairs"]
        x, y = sketches.alias("x"), sketches.alias("y")
        if few:
            rest = in_band.join(mixed.select("band"), "band")
            rest = rest.join(rest.groupBy("node").agg(F.collect_set("band").alias("own")), "node").join(sketches, "node")
            x, y = rest.alias("x"), rest.alias("y")
            apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
            once = F.array_min(F.array_intersect("x.own", "y.own")) == F.col("x.band")  # not in every band they share
            pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & apart & _maybe_similar("x", "y", percent) & once)
            pairs = pairs.selectExpr("x.node AS u", "y.node AS v")
        else:
            if slow:
                rest = in_band.join(mixed.select("band"), "band").select("node", "component").distinct()
                met = staged(spark, pairs_by_rare_shingles(rest.join(sets, "node"), percent), "met")
            else:
                led = in_band.join(mixed.select("band", "lead"), "band").where(F.col("component") != F.col("lead.component"))
                met = led.selectExpr("lead.node AS u", "node AS v").distinct()
            pairs = met.join(x, F.col("u") == F.col("x.node")).join(y, F.col("v") == F.col("y.node"))
            pairs = pairs.where(_maybe_similar("x", "y", percent)).select("u", "v")
        new = staged(spark, _similar(spark, pairs, sets, percent), "similar")
        links = links.unionByName(new)
        components = staged(spark, connected_components(spark, links), "components")
        if few or slow:
            break
        in_band = in_band.drop("component").join(components.withColumnRenamed("component", "c"), "node", "left")
        in_band = staged(spark, in_band.withColumn("component", F.coalesce("c", "node")).drop("c"), "shared-bands")
        turn += 1

    if components is not None:
        classes = classes.join(components, "node", "left").withColumn("node", F.coalesce("component", "node")).drop("component")
    component = F.coalesce("node", "doc_id")
    return signed.join(classes, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.col("node").isNull()).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of two words."""
    return near_duplicates(spark, documents(spark, tables_dir), shingle_size=2)
