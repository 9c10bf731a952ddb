"""Byte-level BPE encoding and decoding from a rank file, in linear time.

Merging pairs by rank takes time that grows with the square of a word.  This encoder finds
all vocabulary tokens in a word with one Aho-Corasick pass over its bytes (as Latin-1
characters), then walks from longest matches on.  A sequence of tokens is what merging by
rank gives exactly if every two neighbours are, so a token is taken only if it is compatible
with the one before; otherwise a shorter one is tried, and a place without one is left for
good.  Compatibility of two tokens is remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import documents, tokenizer_file
from fleetlake.llm.encoding import _SINGLE_SPACE, DOCS_PER_STEP, IDS, MEMO_ENTRIES, halved

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 62  # a part that no merge takes up


class ByteEncoder:
    """Encodes and decodes by the ranks of a vocabulary file."""

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.find = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token, (len(token), rank))
        self.single = {token: (1, rank) for token, rank in self.ranks.items() if len(token) == 1}
        self.automaton.make_automaton()
        self.edges: dict[int, tuple | None] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}

    def _edges(self, rank: int) -> tuple | None:
        """The parts that were a token's last and first while it was merged.

        Each comes with the rank of the merge that took it up.  None if merging the token's
        own bytes gives something else.
        """
        if rank in self.edges:
            return self.edges[rank]
        parts = list(self.tokens[rank])
        lasts, firsts = [], []
        while len(parts) > 1:
            merged, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if merged == NEVER:
                break
            if at == len(parts) - 2:
                lasts.append((parts[-1], merged))
            if at == 0:
                firsts.append((parts[0], merged))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole = [(self.tokens[rank], NEVER)]
        self.edges[rank] = found = (lasts + whole, firsts + whole) if len(parts) == 1 else None
        return found

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens.

        It doesn't if some last part of the left one and some first part of the right one
        merge before either is taken up in its own token; of equal ranks the leftmost goes first.
        """
        key = (left, right)
        if key not in self.fitting:
            if len(self.fitting) > 2 * MEMO_ENTRIES:
                self.fitting = halved(self.fitting)
            a, b = self._edges(left), self._edges(right)
            self.fitting[key] = bool(a and b) and not any(
                (merged := self.ranks.get(x + y, NEVER)) < until_x and merged <= until_y and merged != NEVER
                for x, until_x in a[0]
                for y, until_y in b[1]
            )
        return self.fitting[key]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 text of its bytes."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        options = [[self.single[byte]] for byte in piece]
        for end, match in self.automaton.iter(piece):
            options[end + 1 - match[0]].append(match)  # ever longer ones from each place
        found: list[tuple[int, int]] = []
        left_for_good, at = set(), 0
        while at < len(piece):
            while options[at]:
                length, rank = options[at].pop()
                if at + length in left_for_good:
                    continue
                if self._fits(found[-1][1], rank) if found else self._edges(rank):
                    found.append((length, rank))
                    at += length
                    break
            else:
                left_for_good.add(at)
                at -= found.pop()[0]
        return [rank for _, rank in found]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        first, *rest = _SINGLE_SPACE.split(text or "")
        if len(self.memo) > MEMO_ENTRIES:
            self.memo = halved(self.memo)
        stretches, memo = [first, *[" " + x for x in rest]], self.memo
        for stretch in stretches:
            if stretch not in memo:
                ids: list[int] = []
                for piece in self.find(stretch):
                    ids += self.encode_piece(piece.encode().decode("latin-1"))
                memo[stretch] = np.array(ids, dtype=IDS).tobytes()
        return b"".join(map(memo.__getitem__, stretches))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype=IDS).tolist()))


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def _round_trip(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    codec = byte_encoder(path)
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_PER_STEP):
            step = batch.slice(at, DOCS_PER_STEP)
            ids = [codec.encode(text) for text in step.column(1).to_pylist()]
            yield pa.record_batch(
                [step.column(0), pa.array(ids, pa.binary()), pa.array([codec.decode(x) for x in ids], pa.binary())],
                names=["doc_id", "ids", "decoded"],
            )


def byte_bpe(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: each text's ids (little-endian unsigned 32-bit) and their bytes.

    A null or empty text has no ids; repeated rows are encoded each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_round_trip, path=ranks_path), "doc_id long, ids binary, decoded binary")


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded, as digests of ids and bytes."""
    coded = byte_bpe(documents(spark, tables_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
