"""k-means on whole numbers, where stored distances to fixed pivots rule out most centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import stored

from .vectors import matrix

#: Centroids, and rounds that move them.
CENTROIDS, ROUNDS = 40, 5
#: Components of a vector, and what each is multiplied by before it is rounded down.
WIDTH, SCALE = 64, 256
#: Vectors whose distances to all others are stored, and the sample that they are chosen from.
PIVOTS, PIVOT_SAMPLE = 12, 2000
#: Components reach up to this, so that every squared distance fits a long.
LARGEST = 1 << 27


def whole_vectors(embeddings: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """vec_id and parts, each component times ``scale`` rounded down, for the vectors that take part.

    Left out are vectors that are null, of another length than ``width`` or
    that hold null or non-finite components, or one beyond LARGEST once scaled.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == width) & F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return embeddings.where(usable).select("vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("parts"))


def squared_distances(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row to one vector, or to the same row of another table."""
    apart = rows - to
    return np.einsum("ij,ij->i", apart, apart)


def rounded_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of rows to pivots, rounded down."""
    return np.stack([np.sqrt(squared_distances(rows, p)).astype(np.int64) for p in pivots], axis=1)


def spread_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Rows that lie far apart: each next one has the largest sum of distances to those before."""
    chosen, total = [0], np.zeros(len(rows))
    while len(chosen) < min(count, len(rows)):
        total += np.sqrt(squared_distances(rows, rows[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return rows[chosen]


def nearest_centroids(
    rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of and squared distance to each row's nearest centroid, ties to the smaller number; and distances taken.

    By the triangle inequality a centroid is at least as far from a row as
    their distances to any pivot differ. Centroids are tried from the lowest
    such bound up, and only where the bound does not exceed the best distance
    so far.
    """
    own = rounded_distances(centroids, pivots)
    least = np.zeros((len(rows), len(centroids)), np.int64)
    for column, centres in zip(to_pivots.T, own.T):
        np.maximum(least, np.abs(column[:, None] - centres), out=least)
    least = np.maximum(least - 2, 0) ** 2  # two rounded distances differ by less than two from the exact difference
    order = np.argsort(least, axis=1, kind="stable")
    everyone = np.arange(len(rows))
    best = order[:, 0].copy()
    distance = squared_distances(rows, centroids[best])
    taken = len(rows)
    for turn in order.T[1:]:
        near = np.flatnonzero(least[everyone, turn] <= distance)
        if not len(near):
            break  # later bounds are higher still
        tried = turn[near]
        exact = squared_distances(rows[near], centroids[tried])
        taken += len(near)
        closer = (exact < distance[near]) | ((exact == distance[near]) & (tried < best[near]))
        distance[near[closer]], best[near[closer]] = exact[closer], tried[closer]
    return best, distance, taken


def whole_matrix(column: pa.Array) -> np.ndarray:
    return matrix(column).astype(np.int64)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, parts) with to_pivots, stored once for all rounds."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = rounded_distances(whole_matrix(batch.column("parts")), pivots)
                yield batch.append_column("to_pivots", pa.array([*found], pa.list_(pa.int64())))

    return stored(vectors.mapInArrow(measure, "vec_id long, parts array<int>, to_pivots array<long>"), "pivot-distances")


def moved_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid's members averaged and rounded down; one without members stays.

    Tasks add up their own vectors; one row for each centroid and component
    reaches the driver.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = whole_matrix(batch.column("parts"))
                best, _, _ = nearest_centroids(rows, whole_matrix(batch.column("to_pivots")), centroids, pivots)
                for cluster in np.unique(best):
                    totals[cluster] += rows[best == cluster].sum(axis=0)
                members += np.bincount(best, minlength=len(centroids))
        cluster, position = np.divmod(np.arange(totals.size), totals.shape[1])
        yield pa.record_batch({
            "cluster": pa.array(cluster), "position": pa.array(position), "total": pa.array(totals.ravel()),
            "members": pa.array(np.repeat(members, totals.shape[1])),
        })

    sums = table.select("parts", "to_pivots").mapInArrow(add_up, "cluster long, position long, total long, members long")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        if r.members:
            moved[r.cluster, r.position] = r.total // r.members
    return moved


def cluster_vectors(
    embeddings: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2, width: int = WIDTH, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance of every usable vector, and the final centroids as whole numbers.

    Works on components times ``scale``, rounded down, so that results are
    exact under any partitioning. The ``k`` vectors of smallest seeded hash of
    their id start as centroids (all vectors, if fewer); a vector without an id
    is clustered but starts none. Every row counts, repeated ones too.
    Without any vector there are no centroids.
    """
    vectors = stored(whole_vectors(embeddings, width, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(drawn, "parts").limit(max(k, PIVOT_SAMPLE)).select("parts").collect()
    sample = np.array([r.parts for r in first], np.int64).reshape(-1, width)
    centroids = sample[:k]
    if not len(centroids):
        return vectors.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    pivots = spread_pivots(sample, PIVOTS)
    table = with_pivot_distances(vectors, pivots)
    for _ in range(rounds):
        centroids = moved_centroids(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance, _ = nearest_centroids(
                    whole_matrix(batch.column("parts")), whole_matrix(batch.column("to_pivots")), centroids, pivots
                )
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id"), "cluster": pa.array(best.astype(np.int32)), "distance": pa.array(distance),
                })

    return stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the distances summed by cluster and over all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string",
    )
    by_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = by_cluster.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row for each centroid on these sides.
    return (
        found.join(F.broadcast(by_cluster), "cluster").join(F.broadcast(digests), "cluster").join(F.broadcast(total))
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )
