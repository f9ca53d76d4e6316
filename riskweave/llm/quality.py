"""Quality classifier: boosted trees over statistics of each whole text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import flat_bytes, held_out, in_draw_order, text_parts
from .trees import BoostedTrees, fit_trees

#: Labelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: Documents scoring below this are rejected.
KEEP_SCORE = 0.3

#: Byte classes whose shares describe a text.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n", b".,;:'\"?-()",
    b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)),
)
_SHARE = np.array([[byte in members for members in BYTE_CLASSES] for byte in range(256)], dtype=np.float64)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, byte classes, word lengths, and repetition of words and lines."""
    flat, bounds = flat_bytes(texts)
    out = np.zeros((len(texts), len(BYTE_CLASSES) + 9))
    for row, text in enumerate(texts.to_pylist()):
        start, end = bounds[row], bounds[row + 1]
        if start == end:
            continue
        counts = np.bincount(flat[start:end], minlength=256)
        words, lines = text.split(), text.split("\n")
        n = max(1, len(words))
        pairs = len(set(zip(words, words[1:])))
        out[row, : len(BYTE_CLASSES)] = counts @ _SHARE / (end - start)
        out[row, len(BYTE_CLASSES) :] = (
            np.log1p(end - start), np.log1p(len(words)), len(text) / n, len(set(words)) / n, pairs / n,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), len(lines) / n,
            np.log1p(max(map(len, words), default=0)),
        )
    return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``max_rows`` documents outside the held-out fifth."""
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality").orderBy(in_draw_order(F.col("doc_id")), "quality").limit(max_rows)
        .dropDuplicates(["doc_id"])
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            stats = pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "quality": part.column("quality"), "stats": stats,
            })

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
        .mapInArrow(measure, "doc_id long, quality int, stats array<double>")
        .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    )
    width = len(BYTE_CLASSES) + 9
    return np.array(rows["stats"].tolist(), dtype=np.float64).reshape(-1, width), rows["quality"].to_numpy(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the classifier on a bounded sample of labelled documents."""
    return fit_trees(*labelled_statistics(docs, labels, max_rows))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """doc_id and score, 0 to 1, of every row: the chance that its text is good.

    The whole text alone decides; null and empty texts are scored as empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "score": pa.array(model.score(text_statistics(texts))),
            })

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    model = fit_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            yield part.filter(pa.array(model.score(text_statistics(texts)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
