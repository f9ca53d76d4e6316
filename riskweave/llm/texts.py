"""Helpers for Arrow batches of whole texts: bounded parts, and their bytes as one numpy array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that one numpy step works on at a time; a single longer text stays whole.
PART_BYTES = 2 << 20


def text_parts(
    batches: Iterable[pa.RecordBatch], limit: int = PART_BYTES, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The same rows in parts of about ``limit`` bytes of text, each with its texts, where null has become empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def in_draw_order(doc_id: Column) -> Column:
    """A fixed pseudo-random order of documents, for bounded training samples."""
    return F.xxhash64(doc_id, F.lit(2741))
