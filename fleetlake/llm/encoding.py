"""Encode whole texts with a ``tokenizers`` file inside Spark tasks.

Words recur, so each worker keeps the ids of the pieces between single spaces and line ends
it has seen.  Such a place always ends a pre-token, both where white space is dropped and
where it leads the next word, so encoding the pieces apart gives the ids of the whole text.
New words of plain letters are given to the model alone, which is several times faster than
a whole tokenizer run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import bound_batches

# A memo above this many pieces (some 100 MB) forgets its later half; frequent words come early.
MEMO_ENTRIES = 450_000
DOCS_PER_STEP = 256
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
IDS = np.dtype("<u4")
# Letters below this one have no combining forms, so they can be normalised one by one.
FIRST_OTHER_LETTER = "\u0250"
TWO_IN_LOWER_CASE = "\u0130"


def halved(memo: dict) -> dict:
    return dict(islice(memo.items(), len(memo) // 2))


class StretchEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    For files that keep the letters of a word in one pre-token, and marks in another.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        # What the model is given for each letter, and for a space before a word.
        letters = [chr(x) for x in range(ord(FIRST_OTHER_LETTER)) if chr(x).isalpha()]
        self.letters = {ord(x): self._pre_token(x) for x in letters}
        self.space = self._pre_token(" a")[: -len(self._pre_token("a"))]
        self.marks: dict[str, bytes] = {}
        # Ids of each piece after a space; one that begins with a line end has no space before it.
        self.memo: dict[str, bytes] = {}

    def _pre_token(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        firsts, rows = [], []
        for text in texts:
            spaced = (text or "").replace("\n", " \n")
            # Longer runs of white space are pre-tokens of their own and stay within a piece.
            regular = "  " not in (ended := spaced + " ") and " \n \n " not in ended and not _OTHER_SPACE.search(spaced)
            first, *rest = spaced.split(" ") if regular else _SINGLE_SPACE.split(text)
            firsts.append(first)
            rows.append(rest)
        if len(self.memo) > MEMO_ENTRIES:
            self.memo = halved(self.memo)
        self._learn(set().union(*rows).difference(self.memo))
        return [first + b"".join(map(self.memo.__getitem__, row)) for first, row in zip(self._whole(firsts), rows)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as the tokenizer gives them."""
        if not texts:
            return []
        found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        owner = np.array(found.word_ids, dtype=np.int64)
        ends = (4 * np.searchsorted(owner, np.arange(len(texts)), side="right")).tolist()
        data = np.array(found.ids, dtype=IDS).tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _word(self, piece: str) -> bytes | None:
        """Ids of a piece that is a word of plain letters, with marks behind it or without."""
        line_end, body = piece[:1] == "\n", piece.lstrip("\n")
        word = body.rstrip(punctuation)
        if not word.isalpha() or max(word) >= FIRST_OTHER_LETTER or TWO_IN_LOWER_CASE in word:
            return None
        marks = body[len(word) :]
        plain = piece[: len(piece) - len(marks)]  # kept for all its forms
        ids = self.memo.get(plain)
        if ids is None:
            tokens = [token.id for token in self.model.tokenize(("" if line_end else self.space) + word.translate(self.letters))]
            ids = self.memo[plain] = self._mark("\n" if line_end else "") + pack(f"<{len(tokens)}I", *tokens)
        return ids + self._mark(marks)

    def _mark(self, text: str) -> bytes:
        if text not in self.marks:
            self.marks[text] = self._whole([text])[0]
        return self.marks[text]

    def _learn(self, pieces: Iterable[str]) -> None:
        others = []
        for piece in pieces:
            ids = self._word(piece)
            if ids is None:
                others.append(piece)
            else:
                self.memo[piece] = ids
        self.memo.update(zip(others, self._whole([x if x[:1] == "\n" else f" {x}" for x in others])))


_OTHER_SPACE = re.compile(r"[^\S \n]")


@lru_cache(maxsize=2)
def encoder(path: str) -> StretchEncoder:
    """One encoder for each file and worker, kept from task to task."""
    return StretchEncoder(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str, end: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_PER_STEP):
            step = batch.slice(at, DOCS_PER_STEP)
            ids = [x + end for x in encoder(path).encode(step.column(1).to_pylist())]
            yield pa.record_batch([step.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's token ids followed by ``end_id``.

    Returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).  A null or empty
    text gives the end id alone; repeated rows are encoded each.
    """
    bound_batches(docs.sparkSession)
    end = np.array([end_id], dtype=IDS).tobytes()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_encode, path=tokenizer_path, end=end), "doc_id long, ids binary")
