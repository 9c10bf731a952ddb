"""Fingerprint groups, resampling and lexical search against plain statements of their rules."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from fleetlake.llm import importance_resampling, lexical_search, similar_fingerprints
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_fingerprint(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    runs = [" ".join(w[i : i + 3]) for i in range(max(len(w) - 3, 0) + 1)] if w else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_those_of_all_pairs(spark, table, odd_texts):
    rng = random.Random(3)
    base = prose(1, 400).split()
    texts = {i: t for i, t in odd_texts if i is not None}
    for i in range(150):  # copies of one text with ever more words changed
        words = list(base)
        for _ in range(i // 15):
            words[rng.randrange(len(words))] = f"changed{i}"
        texts[100 + i] = " ".join(words)
    texts |= {500 + i: prose(500 + i, 5) for i in range(200)}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = similar_fingerprints.similar_documents(spark, table(texts)).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in rows)
    assert 20 < len(set(group.values())) < len(texts) - 50  # some are linked, some are not


def test_fingerprints_of_odd_rows(spark, table, odd_texts):
    rows = similar_fingerprints.similar_documents(spark, table(odd_texts).withColumnRenamed("source", "print")).collect()
    assert len(rows) == len(odd_texts)
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {1}
    assert similar_fingerprints.similar_documents(spark, table({})).count() == 0
    assert [tuple(r)[::2] for r in similar_fingerprints.similar_documents(spark, table([(None, "a b")])).collect()] == [(None, None)]


@pytest.mark.parametrize("spread", [3, 8, 64])
def test_tree_loses_no_close_pair(spread):
    """Few varying bits make dense clusters that hardly any cut divides."""
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, spread, (3000, 3)).astype(np.uint64), axis=1)
    prints = np.unique(centres[rng.integers(0, 6, 3000)] ^ flips)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    expected = {(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b}
    tree = similar_fingerprints.plan_shards(prints[::3], 100, 2)
    found = set()
    for one, other in similar_fingerprints._close_pairs(prints, 2):
        found |= {(min(a, b), max(a, b)) for a, b in zip(one.tolist(), other.tolist())}
    assert found == expected
    assert spread == 3 or len(tree) > 3


def test_matrix_crcs():
    words = {bytes(random.Random(n).choices(range(256), k=n)) for n in [*range(1, 140), 1000, 4096, 70_001]}
    assert importance_resampling.word_buckets(words, 1 << 31) == {w: zlib.crc32(w) % (1 << 31) for w in words}


def plain_resampling(texts: dict[int, str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in TERM.findall(lowered(text))]

    own = {i: buckets(t) for i, t in texts.items()}
    s, t = (Counter(b for x in many for b in x) for many in (own.values(), map(buckets, target)))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10_000)]
    rows = {}
    for i, found in own.items():
        weight = sum(gain[b] for b in found)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: place for place, i in enumerate(able[: percent * len(able) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_resampling(spark, table, odd_texts):
    texts = {i: t for i, t in odd_texts if i is not None} | {100 + i: prose(i, 10 + i % 40) for i in range(300)}
    target = [prose(3, 50), None, "Ábc DEF-ghi", prose(5, 200)]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    rows = importance_resampling.resample(spark, table(texts), items, percent=30).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_resampling(texts, target, 30)
    assert len(rows) == len(texts)


def test_resampling_of_odd_rows(spark, table, odd_texts):
    docs, none = table(odd_texts).withColumnRenamed("source", "bucket"), table({})
    rows = importance_resampling.resample(spark, docs, none, percent=100).collect()
    assert len(rows) == len(odd_texts)
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 1 + sum(r["n_features"] >= 20 for r in rows)))
    assert importance_resampling.resample(spark, none, docs).count() == 0


def plain_search(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> set[tuple]:
    own = {i: Counter(TERM.findall(lowered(t))) for i, t in texts.items()}
    n, length = sum(bool(x) for x in own.values()), sum(x.total() for x in own.values())
    df = Counter(term for x in own.values() for term in x)
    found = set()
    for item, text in items.items():
        scores = {}
        for i, terms in own.items():
            m = 75 + 25 * terms.total() * n // length
            for term, times in Counter(TERM.findall(lowered(text))).items():
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                scores[i] = scores.get(i, 0) + times * w * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
        ranked = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))
        found |= {(item, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)}
    return found


@pytest.mark.parametrize("block_terms", [100_000, 40])
def test_search(spark, table, odd_texts, block_terms):
    texts = {i: t for i, t in odd_texts if i is not None} | {100 + i: prose(i % 250, 10 + i % 40).replace("\n", ", ") for i in range(400)}
    texts |= {900: "Émile x-ray X", 901: "émile xray", 902: "x"}
    items = {i: prose(i, 12) for i in range(15)} | {20: None, 21: "", 22: "nowhere", 23: "X x ray; Émile", 24: "日本語テキスト y"}
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = lexical_search.search_documents(spark, table(texts), asked, k=7, block_terms=block_terms).collect()
    assert {tuple(r) for r in rows} == plain_search(texts, items, 7)
    assert len(rows) == len(set(rows))


def test_search_of_odd_rows(spark, table, odd_texts):
    items = spark.createDataFrame([(1, "word"), (1, "word"), (None, "x"), (2, "x y"), (2, "word word")], "item_id long, text string")
    rows = lexical_search.search_documents(spark, table(odd_texts).withColumnRenamed("source", "terms"), items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in rows) == [(0, 1, 5), (1, 1, 4), (2, 1, 4), (2, 1, 5)]
    assert lexical_search.search_documents(spark, table({}), items).count() == 0
    assert lexical_search.search_documents(spark, table(odd_texts), items.limit(0)).count() == 0
