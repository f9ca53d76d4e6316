"""Helpers for embedding columns: which vectors take part, and runs of sorted rows as numpy blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vectors can be compared.

    Left out are null ids, vectors that are null, zero or hold null or
    non-finite parts, and vectors of another length than most.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    )
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(length or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long number lists as the rows of a float64 matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Rows of sorted batches that share their first ``keys`` whole-number columns, one run at a time."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([batch.column(i).to_numpy() for i in range(keys)], axis=1)
        starts = np.flatnonzero((table[1:] != table[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *starts], [*starts, len(table)]):
            key = tuple(table[start].tolist())
            if key != last and kept:
                yield last, pa.Table.from_batches(kept)
                kept = []
            last = key
            kept.append(batch.slice(start, end - start))
    if kept:
        yield last, pa.Table.from_batches(kept)
