"""Near-duplicate documents by SimHash, found with vantage-point trees.

A fingerprint has a bit for each bit of a 64-bit hash, set if more than half of the text's
shingles have it set.  A vantage-point tree halves the fingerprints by their Hamming distance
from one of them: the near ones go inside, the others outside.  By the triangle inequality a
pair that the border parts has its outer one just beyond it, so what lies in that strip is
sent inside as well, and no other branch needs to be searched.

The upper levels of the tree are planned on a bounded sample and deal all fingerprints out to
shards; each shard is cut further by a tree of its own, and its leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import documents, shuffle_width, staged
from fleetlake.llm.components import connected_components
from fleetlake.llm.plain_words import LOWER, steps, with_bytes

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
# Fingerprints the tree's upper levels are planned on; all are dealt out by it.
SAMPLE = 1 << 18
# Distinct fingerprints in a shard (64 MB with their distances) and in a leaf.
SHARD, LEAF = 1 << 22, 128
HASHES_PER_STEP = 1 << 16
PAIRS_PER_STEP = 1 << 21


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles, repeats included; zero without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else iter([b" ".join(words)])
    count = max(len(words) - size, 0) + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, HASHES_PER_STEP):
        bits = np.unpackbits(hashes[at : at + HASHES_PER_STEP].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for step in steps(batches):
        found = np.array([fingerprint(text, size) for text in step.column("text").to_pylist()], dtype=np.uint64)
        yield pa.record_batch([step.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])


def best_cut(prints: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the fewest pairs to compare, judged on some points.

    None if no cut saves a tenth of them.
    """
    some = prints[:: max(1, len(prints) // 512)]
    points = some[:: max(1, len(some) // 8)]
    apart = np.bitwise_count(points[:, None] ^ some[None, :])
    within = np.array([np.bincount(row, minlength=65).cumsum() for row in apart])
    inside = within[:, np.minimum(np.arange(65) + reach, 64)].astype(np.float64)
    costs = (inside / len(some)) ** 2 + (1 - within / len(some)) ** 2
    point, radius = np.unravel_index(np.argmin(costs), costs.shape)
    return (points[point], int(radius)) if costs[point, radius] < 0.9 else None


def _parted(prints: np.ndarray, own: np.ndarray, cut: tuple[np.uint64, int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """What of ``own`` belongs inside, with the strip beyond the border, and outside."""
    distance = np.bitwise_count(prints[own] ^ cut[0])
    return own[distance <= cut[1] + reach], own[distance > cut[1]]


def plan_shards(sample: np.ndarray, largest: int, reach: int) -> list[tuple[np.uint64, int, int, int] | None]:
    """A tree as a list of nodes: vantage point, radius and the two branches' numbers; None for a shard."""
    nodes: list[tuple[np.uint64, int, int, int] | None] = [None]
    open_nodes = [(0, np.arange(len(sample)))]
    while open_nodes:
        number, own = open_nodes.pop()
        cut = best_cut(sample[own], reach) if len(own) > largest else None
        if cut:
            nodes[number] = (*cut, len(nodes), len(nodes) + 1)
            open_nodes += zip((len(nodes), len(nodes) + 1), _parted(sample, own, cut, reach))
            nodes += [None, None]
    return nodes


def _deal(batches: Iterator[pa.RecordBatch], tree: Broadcast, reach: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        open_nodes = [(0, np.arange(len(prints)))]
        while open_nodes:
            number, own = open_nodes.pop()
            if tree.value[number] is None:
                yield pa.record_batch([pa.array(np.full(len(own), number, np.int32)), pa.array(prints[own].view(np.int64))], names=["shard", "print"])
            elif len(own):
                point, radius, inside, outside = tree.value[number]
                open_nodes += zip((inside, outside), _parted(prints, own, (point, radius), reach))


def _close_pairs(prints: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs that differ in at most ``reach`` bits; some come more than once."""
    open_nodes = [np.arange(len(prints))]
    while open_nodes:
        own = open_nodes.pop()
        cut = best_cut(prints[own], reach) if len(own) > LEAF else None
        if cut:
            open_nodes += _parted(prints, own, cut, reach)
            continue
        rows = max(1, PAIRS_PER_STEP // max(len(own), 1))
        for at in range(0, len(own), rows):
            one, other = np.nonzero(np.bitwise_count(prints[own[at : at + rows], None] ^ prints[None, own]) <= reach)
            later = other > one + at
            yield own[one[later] + at], own[other[later]]


def joined(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``labels`` after linking places pairwise: linked places share the smallest label around them."""
    while True:
        a, b = labels[one], labels[other]
        if (a == b).all():
            return labels
        low = np.minimum(a, b)
        labels = labels.copy()
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _shard_links(shard: pa.Table, reach: int) -> pa.Table:
    """A shard's links, as one from each fingerprint to the first it is connected with."""
    prints = np.unique(shard.column("print").to_numpy())
    labels, waiting, n_waiting = np.arange(len(prints)), [], 0
    for pairs in _close_pairs(prints.view(np.uint64), reach):
        waiting.append(pairs)
        n_waiting += len(pairs[0])
        if n_waiting > PAIRS_PER_STEP:
            labels, waiting, n_waiting = joined(labels, *map(np.concatenate, zip(*waiting))), [], 0
    if waiting:
        labels = joined(labels, *map(np.concatenate, zip(*waiting)))
    linked = np.flatnonzero(labels != np.arange(len(prints)))
    return pa.table({"u": prints[linked], "v": prints[labels[linked]]})


def similar_documents(spark: SparkSession, docs: DataFrame, reach: int = MOST_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``reach`` bits are linked; ``component_id``
    is the smallest id reachable over links.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows and ids are each linked by their own
    text; a component has a null id only if all its documents do.
    """
    signed = with_bytes(docs).mapInArrow(partial(_fingerprints, size=shingle_words), "doc_id long, print long")
    signed = staged(spark, signed, "fingerprints")
    classes = staged(spark, signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")

    n = classes.count()
    every = max(1, n // SAMPLE)
    sample = classes.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).select("print").toArrow()["print"].to_numpy()
    shard = min(SHARD, max(n // (4 * shuffle_width(spark)), LEAF))
    tree = spark.sparkContext.broadcast(plan_shards(sample.view(np.uint64), max(shard // every, 1), reach))  # of the sample's size at most
    dealt = classes.select("print").mapInArrow(partial(_deal, tree=tree, reach=reach), "shard int, print long")

    def shard_links(shard: pa.Table) -> pa.Table:
        return _shard_links(shard, reach)

    links = dealt.groupBy("shard").applyInArrow(shard_links, "u long, v long")

    components = connected_components(spark, links).withColumnsRenamed({"node": "print", "component": "root"})
    classes = classes.join(components, "print", "left").withColumn("root", F.coalesce("root", "print"))
    classes = staged(spark, classes, "linked-fingerprints")
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = signed.join(classes.join(smallest, "root").select("print", "component_id"), "print")
    return named.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return similar_documents(spark, documents(spark, tables_dir))
