"""Write token ids as Arrow stream files of equal-length sequences, and read them back.

Every file holds record batches with two fixed-size-list columns: ``input_ids`` and
``attention_mask`` (false only in the padding of the file's last sequence).  All batches
but the last take the same number of bytes, so a reader computes where a sequence lies and
maps it without parsing or copying what comes before.

A table written beside the files (``doc_id, shard, file, start, n_tokens``) says where each
document lies.  It also decides which files count: a file that a lost or repeated task
attempt left behind is in no row of it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import job_workspace
from fleetlake.llm.common import documents, tokenizer_file
from fleetlake.llm.encoding import DOCS_PER_STEP, IDS, encoder

INDEX = "doc_id long, shard int, file string, start long, n_tokens long"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


class TokenFileWriter:
    """Appends token ids to one file; memory holds one record batch."""

    def __init__(self, uri: str, dtype: np.dtype, sequence_length: int, rows_per_batch: int) -> None:
        self.length, self.step, self.dtype = sequence_length, sequence_length * rows_per_batch, dtype
        self.schema = pa.schema(
            [
                ("input_ids", pa.list_(pa.from_numpy_dtype(dtype), sequence_length)),
                ("attention_mask", pa.list_(pa.bool_(), sequence_length)),
            ]
        )
        files, path = _located(uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = files.open_output_stream(path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def append(self, ids: np.ndarray) -> int:
        """Add one document's ids and return where they start in the file."""
        start = self.written + self.held
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        if self.held >= self.step:
            tokens = np.concatenate(self.waiting)
            whole = len(tokens) // self.step * self.step
            for at in range(0, whole, self.step):
                self._write(tokens[at : at + self.step], self.step)
            self.waiting, self.held = [tokens[whole:]], len(tokens) - whole
        return start

    def _write(self, tokens: np.ndarray, real: int) -> None:
        lists = [
            pa.FixedSizeListArray.from_arrays(pa.array(column), self.length)
            for column in (tokens, np.arange(len(tokens)) < real)
        ]
        self.stream.write_batch(pa.record_batch(lists, schema=self.schema))
        self.written += real

    def close(self) -> None:
        if self.held:
            tokens = np.concatenate(self.waiting)
            self._write(np.pad(tokens, (0, -len(tokens) % self.length)), len(tokens))
        self.stream.close()
        self.sink.close()


class TokenFile:
    """Random access to a file of equal-length sequences; local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        files, path = _located(uri)
        self.source = pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)
        self.schema = pa.ipc.open_stream(self.source).schema
        self.source.seek(0)
        pa.ipc.read_message(self.source)
        self.head = self.source.tell()
        first = self._batch_at(self.head)
        self.stride = self.source.tell() - self.head
        self.rows, self.length = first.num_rows, self.schema.field("input_ids").type.list_size

    def _batch_at(self, place: int) -> pa.RecordBatch:
        self.source.seek(place)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self.source), self.schema)

    def batch(self, number: int) -> pa.RecordBatch:
        return self._batch_at(self.head + number * self.stride)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        row = self.batch(number // self.rows).slice(number % self.rows, 1)
        ids, mask = row.column("input_ids").flatten(), row.column("attention_mask").flatten()
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` on, across sequences."""
        per_batch = self.rows * self.length
        parts = []
        while count > 0:
            ids = self.batch(start // per_batch).column("input_ids").flatten().to_numpy()
            parts.append(ids[start % per_batch :][:count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.empty(0, dtype=IDS)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int, length: int, rows: int):
    shard, writer, end = TaskContext.get().partitionId(), None, np.array([end_id], dtype=IDS).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_PER_STEP):
            step = batch.slice(at, DOCS_PER_STEP)
            encode = encoder(tokenizer_path)
            if writer is None:
                small = encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
                uri = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
                writer = TokenFileWriter(uri, np.dtype("<u2" if small else "<u4"), length, rows)
            starts, sizes = [], []
            for ids in encode.encode(step.column(1).to_pylist()):
                tokens = np.frombuffer(ids + end, dtype=IDS)
                starts.append(writer.append(tokens))
                sizes.append(len(tokens))
            same = [pa.array([x] * step.num_rows) for x in (shard, uri)]
            columns = [step.column(0), same[0].cast(pa.int32()), same[1], pa.array(starts), pa.array(sizes)]
            yield pa.record_batch(columns, names=["doc_id", "shard", "file", "start", "n_tokens"])
    if writer is not None:
        writer.close()


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    rows_per_batch: int = 64,
) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order into files under ``folder``/sequences.

    Returns the table of document places, stored in ``folder``/places.  A null or empty text
    is the end id alone; repeated rows are written each; null ids come first; an empty table
    writes no file.
    """
    write = partial(
        _write_shard, folder=f"{folder}/sequences", tokenizer_path=tokenizer_path, end_id=end_id, length=sequence_length, rows=rows_per_batch
    )
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/places")
    return spark.read.schema(INDEX).parquet(f"{folder}/places")


@lru_cache(maxsize=4)
def _opened(uri: str) -> TokenFile:
    return TokenFile(uri)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files, starts, sizes = (batch.column(c).to_pylist() for c in ("file", "start", "n_tokens"))
        found = [_opened(f).tokens(s, n).astype(IDS) for f, s, n in zip(files, starts, sizes)]
        columns = [batch.column("doc_id"), batch.column("shard"), batch.column("start")]
        columns += [pa.array([len(x) for x in found]), pa.array([zlib.crc32(x.tobytes()) for x in found])]
        yield pa.record_batch(columns, names=["doc_id", "shard", "start", "n_tokens", "ids_crc32"])


def token_file_digests(places: DataFrame) -> DataFrame:
    """Read every document's ids back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    totals = places.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    found = places.mapInArrow(_read_back, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return found.join(bases, "shard").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and their ids as the files return them."""
    folder = job_workspace(spark, "token-files")
    places = write_token_files(spark, documents(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_file_digests(places)
