"""Words of whole texts as UTF-8 bytes, cut out by one table of byte values.

Only A-Z is lower-cased, and only ASCII characters separate, so no text needs decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_PER_STEP = 256

# Lower-cases A-Z; bytes.split() then cuts at ASCII white space.
LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))
# Also turns every ASCII character but letters and digits into a space.
LOWER_ALPHANUMERIC = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in LOWER)


def with_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, some at a time, which bounds what a task holds besides its batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_PER_STEP):
            yield batch.slice(at, DOCS_PER_STEP)
