"""Quality rules on whole texts, and on how common their lines are across a host's documents.

Base rules look at one text.  The corpus rule hashes normalised lines, counts in how many
different documents of a host each occurs, removes lines above a limit, and rejects
documents that lose most of their words that way: pages made of menus and boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import bind, documents, without_lines, words

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line in more documents of one host than this is boilerplate.
MAX_DOCUMENTS = 20
# A document needs this share of its words outside boilerplate.
MIN_REMAINING_PERCENT = 50


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    hashes = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    )

    def by_search(h: Column, repeated: Column) -> Column:
        return F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(repeated, x), i)), lambda i: i.isNotNull())

    def by_sorting(h: Column) -> Column:
        def select(windows: Column) -> Column:
            same = F.filter(
                windows, lambda x, i: (F.get(windows, i - 1)["hash"] == x["hash"]) | (F.get(windows, i + 1)["hash"] == x["hash"])
            )
            return F.sort_array(F.transform(same, lambda x: x["at"]))

        return bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), select)

    def places(h: Column) -> Column:
        """Where repeated windows begin; most texts have few of them, which a search finds fastest."""
        repeats = bind(F.sort_array(h), lambda o: F.array_distinct(F.filter(o, lambda x, i: x == F.get(o, i - 1))))
        return bind(
            repeats,
            lambda r: F.when(F.size(r) == 0, F.array().cast("array<int>")).when(F.size(r) <= 16, by_search(h, r)).otherwise(by_sorting(h)),
        )

    # Each window adds what the next one, at most three words on, does not cover.
    return bind(
        bind(hashes, places),
        lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)).cast("long")),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; all zero for a null text."""
    return bind(
        F.coalesce(text, F.lit("")),
        lambda t: bind(
            words(t),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                _repeated_lines(t).alias("n_dup_lines"),
                _repeated_words(w).alias("n_repeat_words"),
            ),
        ),
    )


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with more than digits: its host, number in the text, hash and number of words."""
    lines = docs.select("doc_id", "host", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("nth", "line"))
    normal = F.lower(F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D\d]+", " ")))
    return (
        lines.withColumn("normal", normal)
        .where("normal <> ''")
        .select("doc_id", "host", "content", "nth", F.xxhash64("normal").alias("hash"), F.size(words(F.col("line"))).cast("long").alias("n"))
    )


def boilerplate_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``doc_id, content, removed_words, removed_lines`` for documents that hold boilerplate lines.

    ``docs`` has ``doc_id, host, text``.  Copies of one text count as one document.  Words are
    those of the lines as they stand; lines are numbered from 0.
    """
    lines = _lines(docs)
    common = (
        lines.select("host", "hash", "content")
        .distinct()
        .groupBy("host", "hash")
        .count()
        .where(F.col("count") > max_documents)
        .select("host", "hash")
    )
    # Per document and text: rows that repeat both are alike, so each line is counted once.
    found = lines.join(common, ["host", "hash"]).groupBy("doc_id", "content").agg(F.collect_set(F.struct("nth", "n")).alias("lines"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return found.select("doc_id", "content", total.alias("removed_words"), F.col("lines.nth").alias("removed_lines"))


def apply_line_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_remaining_percent: int = MIN_REMAINING_PERCENT,
) -> DataFrame:
    """Text statistics, verdicts and remaining text for every row of ``docs`` (``doc_id``, ``text`` and a host column).

    ``text`` comes without the lines that are boilerplate of the host; statistics are of the whole text.

    Null and empty texts have no words and fail the base rules.  Documents without a host
    are compared with each other.  Rows that repeat an id and a text get the same verdict.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text").cast("string").alias("text")
    )
    measured = rows.select("doc_id", F.xxhash64("text").alias("content"), "text", text_statistics(F.col("text")).alias("s")).select("doc_id", "content", "text", "s.*")
    lost = boilerplate_lines(rows, max_documents)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    removed = F.coalesce("removed_words", F.lit(0))
    depleted = 100 * (F.col("n_words") - removed) < min_remaining_percent * F.col("n_words")
    remaining = without_lines(F.col("text"), F.col("removed_lines"))
    same = measured["doc_id"].eqNullSafe(lost["doc_id"]) & (measured["content"] == lost["content"])
    return measured.join(lost, same, "left").select(
        measured["doc_id"],
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        removed.alias("boilerplate_words"),
        F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(remaining).alias("text"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents, with their source as host."""
    return apply_line_rules(documents(spark, tables_dir))
