import hashlib

import numpy as np
import pytest

from riskweave.llm import centroids


def brute(rows, k, rounds, width, scale):
    """Plain k-means on Python's whole numbers."""
    kept = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and None not in v and np.isfinite(v).all()]
    drawn = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centres)]
    return sorted((i if i is not None else -1, n, d) for i, v in kept for d, n in [nearest(v)]), centres


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_k_means(spark, seed):
    rng = np.random.default_rng(seed)
    spots = rng.normal(size=(12, 6)) * [1, 5, 0.02][seed]  # the last one makes many ties
    vectors = np.float32(spots[rng.integers(0, 12, 500)] + rng.normal(size=(500, 6)) * [0.2, 1, 0.01][seed])
    rows = [*zip(rng.permutation(9000)[:500].tolist(), vectors.tolist())]
    rows += rows[:3] + [(9001 + i, rows[0][1]) for i in range(60)] + [(None, rows[1][1])]
    rows += [(9100, None), (9101, [1.0] * 5), (9102, [float("nan")] + [1.0] * 5), (9103, [None] + [1.0] * 5), (9104, [float("inf")] * 6), (9105, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    found, centres = centroids.cluster_vectors(table.repartition(4), k=9, rounds=4, width=6, scale=16)
    expected, expected_centres = brute(rows, 9, 4, 6, 16)
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.cluster, r.distance) for r in found.collect()) == expected
    assert centres.tolist() == expected_centres


def test_pivots_rule_out_centroids():
    rng = np.random.default_rng(8)
    spots = rng.integers(-5000, 5000, (30, 8))
    rows = spots[rng.integers(0, 30, 2000)] + rng.integers(-200, 200, (2000, 8))
    pivots = centroids.spread_pivots(rows, 8)
    best, distance, taken = centroids.nearest_centroids(rows, centroids.rounded_distances(rows, pivots), spots, pivots)
    exact = ((rows[:, None] - spots) ** 2).sum(axis=2)
    assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert taken < 0.2 * exact.size


def test_report_and_few_or_no_vectors(spark, tmp_path):
    rows = [(i, [float(i)] * 64) for i in range(3)] + [(5, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for name, part in (("few", table), ("none", table.limit(0))):
        part.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    few = centroids.embedding_clusters(spark, f"{tmp_path}/few").collect()
    assert sorted(r.vec_id for r in few) == [0, 1, 2] and {(r.distance, r.cluster_inertia, r.inertia) for r in few} == {(0, 0, 0)}
    digests = {r.vec_id: r.centroid_sha256 for r in few}
    assert digests[1] == hashlib.sha256(",".join(["256"] * 64).encode()).hexdigest()
    assert centroids.embedding_clusters(spark, f"{tmp_path}/none").count() == 0
