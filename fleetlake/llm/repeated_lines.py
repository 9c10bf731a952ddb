"""Delete runs of lines that an earlier document, or an earlier place, already holds.

Winnowing: from every line on, the shortest stretch of lines with half the words of a run is
hashed, and of the stretches inside each shortest run the one with the smallest hash is its
fingerprint.  Equal runs choose equal fingerprints, so a fingerprint that stands in one place
only rules out all runs around it.  The others are joined by position and extended both ways
to the shortest runs that hold them; those cover every longer repeated run.  The first
occurrence of each run stays, and the lines of later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import bind, documents, staged, without_lines, words

MIN_WORDS = 50
SPACES = " \t\r\x0b\x0c"


def _runs(lines: Column, min_words: int) -> Column:
    """Every shortest run of ``min_words`` or more, from each line on and up to each line.

    A run has the numbers of its first and last line, its hash, and its fingerprint with the
    place where that stands.
    """
    part_words = (min_words + 1) // 2

    def digest(start: Column, end: Column) -> Column:
        return F.xxhash64(F.transform(F.slice(lines, start + 1, end - start + 1), lambda x: x["hash"]))

    def select(owners: Column, starts: Column) -> Column:
        """``owners`` has the line of each word, ``starts`` the first word of each line."""

        def end(i: Column, n: int) -> Column:
            """Last line of the shortest stretch of ``n`` words from line ``i`` on; null beyond the text."""
            return F.get(owners, F.get(starts, i) + n - 1)

        def start(i: Column, n: int) -> Column:
            """First line of the shortest stretch of ``n`` words up to line ``i``; null before the text."""
            return F.get(owners, F.get(starts, i) + F.get(lines, i)["words"] - n)

        def run(x: Column, parts: Column) -> Column:
            inside = F.slice(parts, x["start"] + 1, start(x["end"], part_words) - x["start"] + 1)
            return bind(
                F.array_min(inside),
                lambda least: F.struct(
                    F.get(lines, x["start"])["line"].alias("start"),
                    F.get(lines, x["end"])["line"].alias("end"),
                    digest(x["start"], x["end"]).alias("hash"),
                    least["hash"].alias("fingerprint"),
                    least["at"].alias("at"),
                ),
            )

        parts = F.transform(starts, lambda _, i: F.struct(F.when(end(i, part_words).isNotNull(), digest(i, end(i, part_words))).alias("hash"), i.alias("at")))
        onward = F.transform(starts, lambda _, i: F.struct(i.alias("start"), end(i, min_words).alias("end")))
        back = F.transform(starts, lambda _, i: F.struct(start(i, min_words).alias("start"), i.alias("end")))
        # A run that is the shortest both ways is listed once.
        spans = F.concat(F.filter(onward, lambda x: x["end"].isNotNull()), F.filter(back, lambda x: end(x["start"], min_words) < x["end"]))
        return bind(parts, lambda p: F.transform(spans, lambda x: run(x, p)))

    owners = F.flatten(F.transform(lines, lambda x, i: F.array_repeat(i, x["words"])))
    return bind(
        owners,
        lambda o: bind(
            F.filter(F.transform(o, lambda x, at: F.when((at == 0) | (x != F.get(o, at - 1)), at)), lambda at: at.isNotNull()),
            lambda starts: select(o, starts),
        ),
    )


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, repeated``: for each document with repeated runs, the numbers of their lines.

    ``docs`` has a sortable ``key`` and ``text``.  Blank lines are passed over, but those
    inside a run are numbered with it.
    """
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(i.alias("line"), F.xxhash64(F.btrim(line, F.lit(SPACES))).alias("hash"), F.size(words(line)).alias("words")),
    )
    runs = bind(F.filter(numbered, lambda x: x["words"] > 0), lambda lines: _runs(lines, min_words))
    marks = staged(spark, docs.select("key", F.explode(runs).alias("run")).select("key", "run.*"), "runs")

    spot = F.xxhash64("key", "at")
    shared = marks.groupBy("fingerprint").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).where("a <> b").select("fingerprint")
    hits = staged(spark, marks.join(shared, "fingerprint").select("key", "start", "end", "hash"), "shared-runs")
    place = F.struct("key", "start")
    firsts = hits.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = hits.join(firsts.select("hash", "first"), "hash").where(place != F.col("first"))
    spans = later.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))  # at most two for each line
    return spans.select("key", F.array_distinct(F.flatten(F.transform("spans", lambda x: F.sequence(x["start"], x["end"])))).alias("repeated"))


def _with_deleted(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """``row``, each whole row of ``docs``, its remaining ``text``, and the ``deleted`` lines or null."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    identity = F.struct(F.coalesce(F.col("row.doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("content"))
    rows = rows.withColumn("key", identity)
    filled = bind(
        F.split("text", "\n"),
        lambda lines: F.filter(F.sort_array("repeated"), lambda i: F.get(lines, i).rlike(r"[^\x20\x09-\x0D]")),
    )
    found = rows.join(repeated_runs(spark, rows.select("key", "text"), min_words), "key", "left")
    found = found.withColumn("deleted", F.when(F.col("repeated").isNotNull(), filled))
    return found.select("row", "deleted", F.when(F.col("deleted").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("deleted"))).alias("text"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all its columns, texts cut as by :func:`delete_repeated_lines`."""
    return _with_deleted(spark, docs, min_words).select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, deleted_lines`` for every row of ``docs``.

    Every run of lines of ``min_words`` words or more that equals an earlier one (smaller id,
    null last, then place) is deleted; white space around lines does not count, and blank lines stay.
    ``deleted_lines`` numbers them from 0.  Null, empty and blank texts stay as they are.
    Rows equal in id and text are one document; rows that repeat an id with another text are
    compared like different documents.
    """
    return _with_deleted(spark, docs, min_words).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "text", F.coalesce("deleted", F.array().cast("array<int>")).alias("deleted_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document or place holds."""
    return delete_repeated_lines(spark, documents(spark, tables_dir))
