"""Rank whole documents for query texts by their terms, without an index of the documents.

One Aho-Corasick automaton holds the terms of many items, each between two separators, so a
single pass over a document's bytes counts how often it holds every one of them.  A second
pass over these counts scores documents: each counted term leads to the items that ask for
it.  Tasks keep the best documents of each item only.

Items are taken in blocks of a bounded number of terms, whatever their number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import documents, staged
from fleetlake.llm.plain_words import LOWER_ALPHANUMERIC, steps, with_bytes

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST = 20
# Terms that items of one block ask for, which bounds the automaton (some 50 MB) and the driver's share.
BLOCK_TERMS = 100_000
# Share of the document length in the weight of a term count, in hundredths.
LENGTH_PERCENT = 25
# Candidates that a task holds for each item before it drops all but the best.
HELD = 50
NO_ID = np.iinfo(np.int64).max  # a null id comes last


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, content, term, times``: how often each item asks for each of its terms."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    terms = F.explode(F.split(F.translate("text", UPPER, LOWER), SEPARATORS))
    return rows.select("item_id", F.xxhash64("text").alias("content"), terms.alias("term")).where("term <> ''").groupBy("item_id", "content", "term").agg(F.count("*").alias("times"))


def guarded_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds the number of each term where it stands between spaces, in bytes read as Latin-1."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _scan(batches: Iterator[pa.RecordBatch], automaton: Broadcast) -> Iterator[pa.RecordBatch]:
    for step in steps(batches):
        sizes, found = [], []
        for text in step.column("text").to_pylist():
            plain = b" " + (text or b"").translate(LOWER_ALPHANUMERIC) + b" "
            blank = np.frombuffer(plain, dtype=np.uint8) == 32
            sizes.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
            found.append(Counter(map(itemgetter(1), automaton.value.iter(plain.decode("latin-1")))))
        columns = [step.column("doc_id"), pa.array(sizes, pa.int64())]
        columns += [pa.array([list(x) for x in found], pa.list_(pa.int32())), pa.array([list(x.values()) for x in found], pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["doc_id", "n_terms", "terms", "times"])


class Postings:
    """The items that ask for each term, how often, and the term's weight."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, n_items: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.items, self.times, self.weights, self.n_items = owners[order], times[order], weights, n_items
        self.sizes = np.bincount(terms, minlength=len(weights))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def scores(self, sizes: np.ndarray, held: np.ndarray, terms: np.ndarray, times: np.ndarray, n: int, length: int) -> np.ndarray:
        """Scores of documents (rows) for items; ``held`` says how many of ``terms`` each document has."""
        owner = np.repeat(np.arange(len(sizes)), held)
        norm = (100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * n // max(length, 1))[owner]
        value = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm))
        asked = self.sizes[terms]
        each = np.repeat(np.arange(len(terms)), asked)
        at = np.arange(len(each)) - np.repeat(np.cumsum(asked) - asked, asked) + self.starts[terms][each]
        total = np.zeros(len(sizes) * self.n_items, dtype=np.int64)
        np.add.at(total, owner[each] * self.n_items + self.items[at], value[each] * self.times[at])
        return total.reshape(len(sizes), self.n_items)


def _best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item; of equal ones those with smaller ids."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < k], ids[place < k], scores[place < k]


def _rank(batches: Iterator[pa.RecordBatch], postings: Broadcast, n: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    asked = postings.value
    best = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    least = np.ones(asked.n_items, dtype=np.int64)  # a score below this one is not among the best
    for step in steps(batches):
        ids = step.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        terms, times = step.column("terms"), step.column("times")
        held = terms.value_lengths().to_numpy(zero_copy_only=False)
        scores = asked.scores(step.column("n_terms").to_numpy(), held, terms.flatten().to_numpy(), times.flatten().to_numpy(), n, length)
        rows, items = np.nonzero(scores >= least)
        best = tuple(np.concatenate(x) for x in zip(best, (items, ids[rows], scores[rows, items])))
        if len(best[0]) > HELD * asked.n_items:
            best = _best(*best, k)
            full = np.flatnonzero(np.bincount(best[0], minlength=asked.n_items) == k)
            least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
    items, ids, scores = _best(*best, k)
    yield pa.record_batch([pa.array(items), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["item", "doc_id", "score"])


def _search_block(spark: SparkSession, texts: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The best documents for items whose terms fit one automaton."""
    asked = wanted.toPandas()
    terms, names = asked["term"].factorize()
    owners = asked.groupby(["item_id", "content"], dropna=False, sort=False).ngroup().to_numpy()
    items = asked["item_id"].groupby(owners).first().astype("Int64")
    automaton = spark.sparkContext.broadcast(guarded_automaton(list(names)))
    counted = staged(spark, texts.mapInArrow(partial(_scan, automaton=automaton), "doc_id long, n_terms long, terms array<int>, times array<long>"), "term-counts")

    n, length = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(names))]
    postings = Postings(owners, terms, asked["times"].to_numpy(), np.array(weights, dtype=np.int64), len(items))

    shared = spark.sparkContext.broadcast(postings)
    ranked = counted.mapInArrow(partial(_rank, postings=shared, n=n, length=length, k=k), "item long, doc_id long, score long")
    numbers = spark.createDataFrame([(i, None if x is None else int(x)) for i, x in enumerate(items.astype(object).where(items.notna(), None))], "item long, item_id long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = ranked.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score")  # at most a block's items


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = MOST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item (``item_id, text``).

    Documents without a term of the item are no answers; equal scores go by ascending id,
    null ids last.  Null and empty texts hold no terms.  Repeated documents answer each;
    repeated items count once, and items that share an id with another text are answered each.
    """
    texts = with_bytes(docs)
    wanted = staged(spark, item_terms(items), "item-terms")
    blocks = math.ceil(wanted.count() / block_terms)
    block: Column = F.pmod(F.xxhash64("item_id", "content"), F.lit(max(blocks, 1)))
    found = [_search_block(spark, texts, wanted.where(block == i), k) for i in range(blocks) if not wanted.where(block == i).isEmpty()]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return search_documents(spark, documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
