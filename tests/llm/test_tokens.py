"""Packing, token files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlake.config import job_workspace
from fleetlake.llm import byte_bpe, packing, token_files
from fleetlake.llm.common import tokenizer_file
from fleetlake.llm.encoding import StretchEncoder
from tests.llm.conftest import prose

ALPHABET = "abcdeé theing\n\t '日本語한0123#*==--aaaaΣς̈İß\x1c😀<|endoftext|>"


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, dtype="<u4").tolist()


def library(name: str) -> Tokenizer:
    found = Tokenizer.from_file(tokenizer_file(name))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def reference_bpe():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stretches_give_the_ids_of_whole_texts(name):
    rng = random.Random(3)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 80))) for _ in range(4000)]
    wanted = [e.ids for e in library(name).encode_batch(texts, add_special_tokens=False)]
    assert [ids_of(x) for x in StretchEncoder(tokenizer_file(name)).encode(texts)] == wanted


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_byte_bpe_equals_merging_by_rank(reference_bpe, text):
    codec = byte_bpe.byte_encoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = codec.encode(text)
    assert ids_of(ids) == reference_bpe.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_byte_bpe_of_odd_texts(table, odd_texts, reference_bpe):
    rows = byte_bpe.byte_bpe(table(odd_texts), tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()
    found = sorted((r["doc_id"] or 0, ids_of(r["ids"]), hashlib.sha256(r["decoded"]).digest()) for r in rows)
    assert found == sorted(
        (i or 0, reference_bpe.encode_ordinary(t or ""), hashlib.sha256((t or "").encode()).digest()) for i, t in odd_texts
    )


def naive_best_fit(lengths: list[int], capacity: int) -> int:
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [(f, i) for i, f in enumerate(free) if f >= n]
        if fitting:
            free[min(fitting)[1]] -= n
        else:
            free.append(capacity - n)
    return len(free)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_plan_over_counts_is_best_fit(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    slots = packing.plan_slots(counts, 40)
    used, ranks = defaultdict(list), defaultdict(set)
    for length, first, end, per, sequence, offset in slots:
        for rank in range(first, end):
            nth = rank - first
            ranks[length].add(rank)
            used[sequence + nth // per].append((offset + nth % per * length, length))
    assert {n: set(range(c)) for n, c in counts.items()} == dict(ranks)
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 40
    assert len(used) == naive_best_fit(lengths, 40)


def test_packed_pieces_hold_every_token_once(spark, table, odd_texts):
    rows = packing.pack_documents(spark, table(odd_texts)).collect()
    encode = library("byte_bpe_50k.json")
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    for doc_id, text in dict(odd_texts).items():
        if doc_id in (None, 9):
            continue
        ids = np.array(encode.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start, crc) == (number, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert number == 0 or length == 1024
            at += length
        assert at == len(ids)


def test_packing_an_empty_table(spark, table):
    assert packing.pack_documents(spark, table({})).count() == 0


def test_token_files_give_back_all_ids(spark, table, odd_texts):
    texts = odd_texts + [(i, prose(i, i)) for i in range(20, 60)]
    folder = job_workspace(spark, "token-file-test")
    path = tokenizer_file("word_bpe_49k.json")
    places = token_files.write_token_files(spark, table(texts), folder, path, end_id=1, sequence_length=64, rows_per_batch=4)
    encode = library("word_bpe_49k.json")
    found = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in token_files.token_file_digests(places).collect())
    assert [r[1] for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    assert [r[0] for r in found] == [sum(x[2] for x in found[:n]) for n in range(len(found))]
    by_id = {i: encode.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts if i is not None}
    for _, doc_id, n, crc in found:
        if doc_id is not None:
            assert (n, crc) == (len(by_id[doc_id]), zlib.crc32(np.array(by_id[doc_id], dtype="<u4").tobytes()))


def test_sequences_of_a_token_file(tmp_path):
    path = str(tmp_path / "own" / "tokens.arrow")
    writer = token_files.TokenFileWriter(path, np.dtype("<u2"), sequence_length=8, rows_per_batch=3)
    tokens = np.arange(100)
    assert [writer.append(tokens[a:b]) for a, b in ((0, 1), (1, 1), (1, 70), (70, 100))] == [0, 1, 1, 70]
    writer.close()
    stored = token_files.TokenFile(path)
    for n in range(13):
        ids, mask = stored.sequence(n)
        assert ids[mask].tolist() == tokens[8 * n : 8 * n + 8].tolist() and len(ids) == 8
    assert stored.tokens(20, 50).tolist() == tokens[20:70].tolist()


def test_no_token_file_for_an_empty_table(spark, table):
    folder = job_workspace(spark, "token-file-test")
    places = token_files.write_token_files(spark, table({}), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert token_files.token_file_digests(places).count() == 0
    assert not os.path.exists(f"{folder}/sequences".removeprefix("file://"))
