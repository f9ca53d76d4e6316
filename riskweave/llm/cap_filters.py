"""Near-duplicate embeddings: spherical-cap filters from a random product code, joined and verified exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import stored

from .components import components, linked_roots, sized
from .vectors import matrix, runs, usable_vectors

#: Cosine from which two vectors are linked.
LEAST_COSINE = 0.9
#: Vectors that a filter holds on average, and vectors compared in one block.
FILTER_ROWS, BLOCK_ROWS = 400, 1024
#: Filters that two vectors at the least cosine share on average; 1 in e**SHARED_FILTERS pairs would share none
#: if filters were independent.
SHARED_FILTERS = 14.0
#: Rotations, each with its own code.
CODES = 16
#: Vectors that the common direction of all is taken from, at most: those with the smallest hashes.
CENTRE_ROWS = 4096


@dataclass(frozen=True)
class CapFilters:
    """Directions made of one code word for each half of a rotated vector; a filter is the cap around a direction.

    There are several rotations, each with a code of its own, so that a vector
    that lies badly for one is caught by another. Filters apply to what is left
    of a unit vector without ``centre``, the mean of all, so that vectors which
    share a direction don't crowd into the caps around it.
    """

    rotations: np.ndarray  # (codes, width, width)
    words: np.ndarray  # (codes, 2, words, width / 2)
    threshold: float
    centre: np.ndarray
    spread: float

    @classmethod
    def fit(cls, size: int, sample: np.ndarray, seed: int = 23) -> CapFilters:
        """Caps so small that each holds about FILTER_ROWS of ``size`` vectors, and as many as recall asks for.

        ``sample`` holds some of the unit vectors.
        """
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        centre = sample.mean(axis=0) if len(sample) else np.zeros(width)
        spread = max(0.2, 1 - centre @ centre) ** 0.5
        # Distances stay as they are without the centre, but count for more among shorter vectors.
        least = 1 - (1 - LEAST_COSINE) / spread**2
        share = min(0.05, FILTER_ROWS / max(1, size))
        cut = NormalDist().inv_cdf(1 - share)
        # Chance that a vector at the least cosine is in a cap that holds the other one.
        depth = np.linspace(cut, cut + 6, 2001)
        weight = np.exp(-(depth**2) / 2)
        tail = [1 - NormalDist().cdf((cut - least * x) / (1 - least**2) ** 0.5) for x in depth]
        both = float((weight * tail).sum() / weight.sum())
        count = int(np.ceil((SHARED_FILTERS / both / share / CODES) ** 0.5))
        width += width % 2
        words = rng.normal(size=(CODES, 2, count, width // 2))
        words /= np.linalg.norm(words, axis=3, keepdims=True) * 2**0.5
        rotations = np.linalg.qr(rng.normal(size=(CODES, width, width)))[0]
        return cls(rotations, words, cut / width**0.5, centre, spread)

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each unit vector, all filters whose direction it exceeds the threshold with, in rising order."""
        unit = (unit - self.centre) / self.spread
        if unit.shape[1] % 2:
            unit = np.pad(unit, ((0, 0), (0, 1)))
        count = self.words.shape[2]
        found: list[list[np.ndarray]] = [[] for _ in unit]
        for code, (rotation, words) in enumerate(zip(self.rotations, self.words)):
            left, right = (half @ part.T for half, part in zip(np.hsplit(unit @ rotation, 2), words))
            best = right.max(axis=1)
            for out, a, b, top in zip(found, left, right, best):
                rows = np.flatnonzero(a + top >= self.threshold)
                if len(rows):
                    row, column = np.nonzero(a[rows, None] + b >= self.threshold)
                    out.append((code * count + rows[row]) * count + column)
        return [np.concatenate(out) if out else np.zeros(0, np.int64) for out in found]


def cap_links(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """vec_id, n_links and root, once for every filter in which a vector has links.

    ``vectors`` has vec_id, embedding and copies (vectors equal to this one,
    itself included). A pair counts in the first filter that it shares.
    Filters with many vectors are compared in pairs of blocks.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(filters)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            yield batch.append_column("filters", pa.array(shared.value.decode(unit), pa.list_(pa.int64())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (at, first, second), group in runs(batches, 3):
            if group.num_rows < 2:
                continue
            group = group.sort_by("vec_id")
            ids, own = group["vec_id"].to_numpy(), group["own"].to_numpy()
            rows = matrix(group["embedding"])
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            linked = unit @ unit.T >= LEAST_COSINE
            np.fill_diagonal(linked, False)
            if first != second:
                linked &= own[:, None] != own
            busy = np.flatnonzero(linked.any(axis=1))
            if not len(busy):
                continue
            linked = linked[np.ix_(busy, busy)]
            root = linked_roots(linked)
            lists = group["filters"].take(pa.array(busy)).combine_chunks()
            owner = np.repeat(np.arange(len(busy)), lists.value_lengths().to_numpy())
            earlier = lists.flatten().to_numpy()
            owner, earlier = owner[earlier < at], earlier[earlier < at]
            names, column = np.unique(earlier, return_inverse=True)
            member = np.zeros((len(busy), len(names)), np.float32)
            member[owner, column] = 1
            counted = linked & (member @ member.T == 0)
            n_links = counted @ group["copies"].to_numpy()[busy]
            yield pa.record_batch({
                "vec_id": pa.array(ids[busy]), "n_links": pa.array(n_links.astype(np.int64)), "root": pa.array(ids[busy][root]),
            })

    kind = vectors.schema["embedding"].dataType.simpleString()
    decoded = stored(vectors.mapInArrow(decode, f"vec_id long, embedding {kind}, copies long, filters array<long>"), "filters")
    entries = decoded.select(F.explode("filters").alias("at"), "vec_id")
    blocks = entries.groupBy("at").count().where("count > 1").select("at", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    return (
        decoded.select("*", F.explode("filters").alias("at")).join(sized(stored(blocks, "blocks")), "at")
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("at", F.least("own", "other").cast("long").alias("first"), F.greatest("own", "other").cast("long").alias("second"),
                "own", "vec_id", "embedding", "copies", "filters")
        .repartition("at", "first", "second").sortWithinPartitions("at", "first", "second")
        .mapInArrow(compare, "vec_id long, n_links long, root long")
    )


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding).

    Vectors at a cosine of 0.9 or more that share a filter are linked; nearly
    all such pairs do, and no other pair is linked. Equal vectors are linked
    with certainty and are searched once. Unusable vectors link with nothing,
    nor do rows without an id, whose component is null. Rows that repeat an id
    count as one vector.
    """
    usable = usable_vectors(embeddings)
    classes = stored(
        usable.distinct().groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select("vec_id", "embedding", "copies"),
        "vectors",
    )
    some = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_ROWS).toArrow()
    rows = matrix(some["embedding"]) if some.num_rows else np.zeros((0, 2))
    filters = CapFilters.fit(classes.count(), rows / np.linalg.norm(rows, axis=1, keepdims=True))
    found = stored(cap_links(classes, filters), "cap-links")
    labels = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    per_class = stored(
        classes.join(totals, "vec_id", "left").join(labels.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            F.col("vec_id").alias("same_as"), "embedding", "copies",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        ),
        "classes",
    )
    alone = per_class.where("copies = 1").select(F.col("same_as").alias("vec_id"), "n_links", "component_id")
    several = usable.join(per_class.where("copies > 1"), "embedding").select("vec_id", "n_links", "component_id").distinct()
    return (
        embeddings.select("vec_id").join(alone.union(several), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
