"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made on the histogram of piece lengths: best-fit decreasing places whole counts
of equal lengths at a time, so the driver sees at most one number per length.  Documents
then take their planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import documents, shuffle_width, staged, tokenizer_file
from fleetlake.llm.encoding import encode_documents

SLOTS = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, slot_offset long"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Each row says: pieces of ``length`` with ranks from ``first_rank`` to ``end_rank``
    (exclusive) fill consecutive sequences from ``first_sequence`` on, ``per_sequence`` in
    each, beginning at ``slot_offset``.  A run of equal sequences at least halves its room
    whenever it is used, so the plan holds at most a few rows times ``log2(capacity)`` for
    each length, whatever the number of documents.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs of sequences by free tokens
    slots, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = next((r for r in range(length, capacity + 1) if room[r]), capacity)
            if not room[free]:
                new = math.ceil(left / (capacity // length))
                room[free].append((opened, new))
                opened += new
            first, n = room[free].pop()
            most = free // length
            # Whole sequences first, then one that takes what is left over.
            for per, used in ((most, min(n, left // most)), (left % most, 1)):
                if per and used and n and per * used <= left:
                    slots.append((length, rank, rank + per * used, per, first, capacity - free))
                    room[free - per * length].append((first, used))
                    rank, left, first, n = rank + per * used, left - per * used, first + used, n - used
            if n:
                room[free].append((first, n))
    return slots


def cut_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    Only documents above the capacity are cut; all their pieces but the first are full.
    """
    total = (F.octet_length("ids") / 4).cast("long")
    first = F.pmod(total - 1, F.lit(capacity)) + 1
    piece = F.explode(F.sequence(F.lit(0), F.ceil(total / capacity).cast("int") - 1))
    return (
        encoded.select("doc_id", "ids", first.alias("head"), piece.alias("piece"))
        .withColumn("start", F.when(F.col("piece") == 0, 0).otherwise(F.col("head") + (F.col("piece") - 1) * capacity))
        .withColumn("length", F.when(F.col("piece") == 0, F.col("head")).otherwise(capacity).cast("long"))
        .select(
            "doc_id",
            "piece",
            F.col("start").cast("long").alias("start"),
            "length",
            F.expr("substring(ids, int(4 * start + 1), int(4 * length))").alias("ids"),
        )
    )


def best_fit_pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and any payload) with ``sequence_id`` and ``offset``.

    Lengths lie between 1 and ``capacity``.  Pieces of one length are ranked in hashed
    slices, so a length that most documents share is spread over all tasks.  Repeated rows
    each take a slot of their own.  ``pieces`` is read several times: pass a stored table.
    """
    slices = 4 * shuffle_width(spark)
    rows = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    counts = rows.groupBy("length", "slice").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOTS)

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (
        rows.withColumn("rank_in_slice", F.row_number().over(within))
        .join(bases, ["length", "slice"])
        .withColumn("rank", F.col("base") + F.col("rank_in_slice") - 1)
    )
    nth = F.col("rank") - F.col("first_rank")
    return (
        ranked.alias("p")
        .join(
            F.broadcast(slots).alias("s"),  # bounded by the capacity, see plan_slots
            (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
        )
        .select(
            *[F.col(f"p.{c}") for c in pieces.columns],
            (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("slot_offset") + nth % F.col("per_sequence") * F.col("p.length")).alias("offset"),
        )
    )


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    capacity: int = 1024,
) -> DataFrame:
    """Tokenise whole documents and place every piece in a training sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A null or
    empty text is a piece of one token; an empty table gives no rows.  To build the
    sequences themselves, carry ``ids`` through :func:`best_fit_pack`.
    """
    encoded = encode_documents(docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"), end_id)
    pieces = cut_pieces(encoded, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return best_fit_pack(spark, staged(spark, pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark, documents(spark, tables_dir))
