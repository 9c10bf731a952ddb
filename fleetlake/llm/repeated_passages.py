"""Remove passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the bytes; a chunk ends at a space whose hash is the smallest of the
spaces around it.  Whether a place is a boundary depends on the bytes near it alone, so the
same passage falls into the same chunks wherever it stands, whatever was inserted before it.

From every chunk on, the shortest stretch of neighbouring chunks with enough bytes is compared
by digest.  Of each stretch the first occurrence (smallest document, then place) stays, and
later ones go, so all that is removed stands in an equally long stretch that came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import bound_batches, documents, staged
from fleetlake.llm.plain_words import steps

# One pseudo-random number for every byte value.
GEAR = np.random.Generator(np.random.PCG64(20240401)).integers(0, 1 << 32, 256, dtype=np.uint32)
# A boundary's hash is the smallest of this many places on either side: a chunk is about five words.
AROUND = 2
# Within longer words, one in eight characters may also be a boundary.
LONG_WORD, SOME = 32, np.uint32(0b111 << 29)
MIN_BYTES = 100
REMOVED = "array<struct<start: long, length: long>>"


def boundaries(data: bytes) -> np.ndarray:
    """Ends of the chunks of a UTF-8 text; the last is the length of the text."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.int64)
    rolled = GEAR[raw]
    for reach in (1, 2, 4):  # the hash over 2, 4 and 8 bytes
        rolled[reach:] += rolled[:-reach] << np.uint32(reach) if len(rolled) > reach else 0
    possible = (raw == 0x20) | (raw == 0x0A)
    place = np.arange(len(raw))
    far = place - np.maximum.accumulate(np.where(possible, place, 0)) > LONG_WORD
    if far.any():
        possible |= far & ((rolled & SOME) == 0) & np.append((raw[1:] & 0xC0) != 0x80, True)
    places = np.flatnonzero(possible)
    values = np.pad(rolled[places].astype(np.int64), AROUND, constant_values=1 << 32)
    own = values[AROUND : len(values) - AROUND]
    least = np.ones(len(places), dtype=bool)
    for k in range(AROUND):
        least &= (own < values[k : k + len(own)]) & (own <= values[k + AROUND + 1 :][: len(own)])
    ends = places[least] + 1
    return ends if len(ends) and ends[-1] == len(raw) else np.append(ends, len(raw))


def stretches(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the shortest stretch of ``min_bytes`` or more from each chunk on.

    The last one is the shortest that reaches the end of the text.
    """
    ends = boundaries(data)
    starts = np.append(0, ends[:-1])[: len(ends)]
    starts = starts[: np.searchsorted(starts, len(data) - min_bytes, side="right")] if len(data) >= min_bytes else starts[:0]
    stops = ends[np.searchsorted(ends, starts + min_bytes)]
    return (np.append(starts, starts[-1]), np.append(stops, len(data))) if len(starts) and stops[-1] < len(data) else (starts, stops)


def _digest(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for step in steps(batches):
        digests = []
        for text in step.column("text").to_pylist():
            data = text or b""
            digests.append([xxhash.xxh3_64_intdigest(data[a:b]) - (1 << 63) for a, b in zip(*(x.tolist() for x in stretches(data, min_bytes)))])
        yield pa.record_batch([step.column("key"), pa.array(digests, pa.list_(pa.int64()))], names=["key", "digests"])


def cut_text(data: bytes, later: list[dict], min_bytes: int) -> tuple[str, list[dict[str, int]]]:
    """The text without the stretches in ``later``, and what was removed, in characters."""
    starts, stops = (x.tolist() for x in stretches(data, min_bytes))
    runs: list[list[int]] = []
    for start, stop, digest in sorted((starts[x["nth"]], stops[x["nth"]], x["digest"]) for x in later if x["nth"] < len(starts)):
        if xxhash.xxh3_64_intdigest(data[start:stop]) - (1 << 63) != digest:
            continue  # found in another text with this id
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(stop, runs[-1][1])
        else:
            runs.append([start, stop])
    kept, removed, at, chars = [], [], 0, 0
    for start, stop in runs:
        kept.append(data[at:start].decode())
        chars += len(kept[-1])
        removed.append({"start": chars, "length": len(data[start:stop].decode())})
        chars, at = chars + removed[-1]["length"], stop
    return "".join([*kept, data[at:].decode()]), removed


def _cut(text: Column, later: Column, min_bytes: int) -> Column:
    """``text`` and ``removed`` of documents with later occurrences; null for all others."""

    @F.arrow_udf(f"text string, removed {REMOVED}")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = [None if own is None else cut_text(data, own, min_bytes) for data, own in zip(texts.to_pylist(), marks.to_pylist())]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.array([row and {"text": row[0], "removed": row[1]} for row in rows], pa.struct([("text", pa.string()), ("removed", spans)]))

    return cut(F.when(later.isNotNull(), text.cast("binary")), later)


def _with_cuts(spark: SparkSession, docs: DataFrame, min_bytes: int) -> DataFrame:
    """``row``, each whole row of ``docs``, and ``cut``: its text and what was removed, or null."""
    bound_batches(spark)
    text = F.col("text").cast("string")
    without_id = F.shiftrightunsigned(F.xxhash64(text), 2) + (1 << 62)  # after all usual ids
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), without_id).alias("key"), text.alias("text"))
    digests = rows.select("key", F.col("text").cast("binary").alias("text")).mapInArrow(partial(_digest, min_bytes=min_bytes), "key long, digests array<long>")
    found = digests.select("key", F.posexplode("digests").alias("nth", "digest"))
    repeated = digests.select(F.explode("digests").alias("digest")).groupBy("digest").count().where("count > 1").select("digest")
    hits = staged(spark, found.join(repeated, "digest"), "repeated-stretches")

    place = F.struct("key", "nth")
    firsts = hits.groupBy("digest").agg(F.min(place).alias("first"))
    later = hits.join(firsts, "digest").where(place != F.col("first"))
    marks = later.groupBy("key").agg(F.collect_set(F.struct("nth", "digest")).alias("later"))  # at most one for each chunk of a text
    return rows.join(marks, "key", "left").select("row", _cut(F.col("text"), F.col("later"), min_bytes).alias("cut"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with all its columns, texts cut as by :func:`remove_repeated_passages`."""
    text = F.coalesce("cut.text", "row.text").alias("text")
    return _with_cuts(spark, docs, min_bytes).select(*[text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, text, n_removed, removed``: every document without passages seen before.

    Only stretches of ``min_bytes`` or more go.  The two ends of a repeated passage may stay, up
    to a chunk or two each.  ``removed`` lists the spans in characters of the original text.
    Null and empty texts, and shorter ones, stay as they are.  Rows that share an id are taken
    as one document, of which equal places are the same place; null ids come last and are told
    apart by text.
    """
    removed = F.coalesce("cut.removed", F.array().cast(REMOVED))
    return _with_cuts(spark, docs, min_bytes).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.coalesce("cut.text", F.col("row.text").cast("string")).alias("text"),
        F.aggregate(removed, F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("n_removed"),
        removed.alias("removed"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document or place holds."""
    return remove_repeated_passages(spark, documents(spark, tables_dir))
