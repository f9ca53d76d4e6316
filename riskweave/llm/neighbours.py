"""Approximate nearest neighbours: learned partitions of a neighbour graph, and exact scores within them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.session import stored

from .vectors import matrix, runs, usable_vectors

#: Neighbours returned for each query.
NEAREST = 20
#: Vectors that the partitions are learned from, at most, and those that then set the number of partitions to search.
TRAINING_ROWS, TUNING_ROWS = 4096, 3072
#: Share of the true neighbours that the tuning vectors must find.
RECALL = 0.97
#: Vectors that a partition holds on average, up to this many partitions.
PARTITION_ROWS, MOST_PARTITIONS = 3000, 128
#: Candidates, or queries, that are scored in one block.
BLOCK_ROWS = 4096


def neighbour_graph(rows: np.ndarray, degree: int = 12) -> np.ndarray:
    """For each row, the rows of largest inner product, itself excluded."""
    near = []
    for start in range(0, len(rows), 512):
        scores = rows[start : start + 512] @ rows.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        near.append(np.argpartition(-scores, min(degree, len(rows) - 1) - 1, axis=1)[:, :degree])
    return np.concatenate(near)


def balanced_partitions(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Halve the graph again and again where few links cross, always in equal halves.

    Repeated averaging over neighbours leaves values that change slowly along
    links; each half takes the rows on one side of their median.
    """
    label = np.zeros(len(near), np.int64)
    source = np.repeat(np.arange(len(near)), near.shape[1])
    target = near.ravel()
    while label.max() + 1 < parts:
        inside = label[source] == label[target]
        a, b = np.concatenate([source[inside], target[inside]]), np.concatenate([target[inside], source[inside]])
        degree = np.bincount(a, minlength=len(near)) + 1.0
        size = np.bincount(label)
        value = rng.normal(size=len(near))
        for _ in range(60):
            value = (value + np.bincount(a, value[b], len(near))) / degree
            value -= (np.bincount(label, value * degree) / np.bincount(label, degree))[label]
            value /= np.sqrt(np.bincount(label, value**2) / size + 1e-12)[label]
        order = np.lexsort((value, label))
        rank = np.empty(len(near), np.int64)
        rank[order] = np.arange(len(near)) - np.repeat(np.cumsum(size) - size, size)
        label = 2 * label + (rank >= (size // 2)[label])
    return label


@dataclass
class Router:
    """A small network that gives each vector's chances of belonging to the partitions, and how many to search."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    probes: int = 1

    @classmethod
    def fit(cls, rows: np.ndarray, label: np.ndarray, parts: int, rng: np.random.Generator, width: int = 128) -> Router:
        size = rows.shape[1]
        weights = [rng.normal(size=(size, width)) / size**0.5, np.zeros(width), rng.normal(size=(width, parts)) / width**0.5, np.zeros(parts)]
        speed = [np.zeros_like(w) for w in weights]
        rows = rows / (np.linalg.norm(rows, axis=1, keepdims=True) + 1e-12) * size**0.5
        epochs = 25
        for epoch in range(epochs):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                x = rows[batch]
                h = np.maximum(x @ weights[0] + weights[1], 0)
                error = softmax(h @ weights[2] + weights[3])
                error[np.arange(len(batch)), label[batch]] -= 1
                error /= len(batch)
                back = error @ weights[2].T * (h > 0)
                for i, slope in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                    speed[i] = 0.9 * speed[i] - 0.05 * (1 - epoch / epochs) * (slope + 1e-3 * weights[i])
                    weights[i] += speed[i]
        return cls(*weights)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True) * rows.shape[1] ** 0.5
        return softmax(np.maximum(rows @ self.hidden + self.hidden_bias, 0) @ self.output + self.output_bias)

    def tune(self, rows: np.ndarray, nearest: int, recall: float) -> None:
        """Search as many partitions as held-back vectors need to find ``recall`` of their true neighbours."""
        if not len(rows):
            self.probes = self.output.shape[1]
            return
        chances = self.chances(rows)
        home = chances.argmax(axis=1)
        place = np.argsort(np.argsort(-chances, axis=1), axis=1)  # of each partition in a vector's order
        needed = place[np.arange(len(rows))[:, None], home[neighbour_graph(rows, nearest)]]
        found = np.cumsum(np.bincount(needed.ravel(), minlength=chances.shape[1])) / needed.size
        self.probes = int(np.searchsorted(found, recall)) + 1


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_router(vectors: DataFrame, size: int, nearest: int = NEAREST, seed: int = 31) -> Router:
    """Learn partitions, two at least, from a bounded sample of ``vectors``."""
    rng = np.random.default_rng(seed)
    parts = 1 << max(1, min(size // PARTITION_ROWS, MOST_PARTITIONS).bit_length() - 1)
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(TRAINING_ROWS + TUNING_ROWS).toArrow()
    if not sample.num_rows:
        return Router(np.zeros((1, 1)), np.zeros(1), np.zeros((1, parts)), np.zeros(parts))
    rows = matrix(sample["embedding"])
    held_back = len(rows) * TUNING_ROWS // (TRAINING_ROWS + TUNING_ROWS)
    training, tuning = rows[: len(rows) - held_back], rows[len(rows) - held_back :]
    router = Router.fit(training, balanced_partitions(neighbour_graph(training), parts, rng), parts, rng)
    router.tune(tuning, nearest, RECALL)
    return router


def nearest_vectors(embeddings: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score: for each query the ``nearest`` vectors found of largest inner product.

    Queries are the rows of ``embeddings`` (vec_id, embedding) for which
    ``is_query`` holds; each is compared with every other vector of the
    partitions it is routed to, never with itself. Equal scores go by smaller
    vec_id. Unusable vectors take no part; of rows that repeat an id one
    counts. Every vector is indexed, and only the choice of partitions is
    approximate.
    """
    vectors = stored(usable_vectors(embeddings).dropDuplicates(["vec_id"]), "vectors")
    size = vectors.count()
    router = vectors.sparkSession.sparkContext.broadcast(fit_router(vectors, size, nearest))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = router.value.chances(matrix(batch.column("embedding"))).argmax(axis=1) if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("part", pa.array(home))

    kind = vectors.schema["embedding"].dataType.simpleString()
    homes = stored(vectors.mapInArrow(assign, f"vec_id long, embedding {kind}, part long"), "homes")
    sizes = {r.part: r["count"] for r in homes.groupBy("part").count().collect()}
    held = np.array([sizes.get(part, 0) for part in range(router.value.output.shape[1])])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-router.value.chances(matrix(batch.column("embedding"))), axis=1, kind="stable")
            # On from the usual number until there are enough candidates besides the query.
            enough = (np.cumsum(held[order], axis=1) <= nearest).sum(axis=1) + 1
            parts = [row[: max(n, router.value.probes)] for row, n in zip(order, enough)]
            yield batch.append_column("parts", pa.array(parts, pa.list_(pa.int64())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches, 3):
            asks = group["asks"].to_numpy()
            ids, rows = group["vec_id"].to_numpy(), matrix(group["embedding"])
            (query_ids, queries), (ids, rows) = (ids[asks], rows[asks]), (ids[~asks], rows[~asks])
            found = []
            for start in range(0, len(queries) if len(ids) else 0, 256):
                own = query_ids[start : start + 256]
                scores = queries[start : start + 256] @ rows.T
                scores[own[:, None] == ids] = -np.inf
                least = np.partition(scores, max(0, len(ids) - nearest), axis=1)[:, max(0, len(ids) - nearest)]
                # Products in blocks round differently, so near ties are scored again one by one.
                for query, vector, line, level in zip(own, queries[start : start + 256], scores, least):
                    near = np.flatnonzero((line >= level - 1e-9 * (1 + abs(level))) & (line > -np.inf) if level > -np.inf else line > -np.inf)
                    exact = (rows[near] * vector).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:nearest]
                    found.append((np.full(len(best), query), ids[near][best], exact[best]))
            if found:
                query, vec_id, exact = (np.concatenate(column) for column in zip(*found))
                yield pa.record_batch({"query_id": pa.array(query), "vec_id": pa.array(vec_id), "score": pa.array(exact)})

    queries = vectors.where(is_query).mapInArrow(route, f"vec_id long, embedding {kind}, parts array<long>")
    queries = stored(queries.select("vec_id", "embedding", F.explode("parts").alias("part")), "queries")
    blocks = (
        homes.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("rows"))
        .join(queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("asked")), "part")
    )
    blocks = F.broadcast(stored(blocks, "blocks"))  # one row for each partition
    zero = F.lit(0).cast("long")

    def placed(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other kind."""
        spread = rows.join(blocks, "part").withColumn("at", F.pmod(F.xxhash64("vec_id"), own)).withColumn(
            "with", F.explode(F.sequence(zero, F.col(other) - 1))
        )
        first, second = ("with", "at") if asks else ("at", "with")
        return spread.select("part", F.col(first).alias("block"), F.col(second).alias("query_block"), F.lit(asks).alias("asks"), "vec_id", "embedding")

    keys = ["part", "block", "query_block"]
    scored = (
        placed(homes, "rows", "asked", False).union(placed(queries, "asked", "rows", True))
        .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(score, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
