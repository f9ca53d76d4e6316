import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import neighbours


def brute(ids, rows, queries, k=20):
    out = {}
    for q in queries:
        score = (rows * rows[ids.index(q)]).sum(axis=1)
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-score[i], ids[i]))[:k]
        out[q] = [(ids[i], score[i]) for i in order]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_searching_all_partitions_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RECALL", 2.0)
    rng = np.random.default_rng(3)
    rows = np.float32(rng.normal(size=(90, 8)))
    rows[40:80] = rows[3]  # equal vectors tie
    ids = rng.permutation(400)[:90].tolist()
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [1.0]), (None, rows[0].tolist())]
    table = spark.createDataFrame([*zip(ids, rows.tolist()), *odd, (ids[0], rows[0].tolist())], "vec_id long, embedding array<float>")
    got = found(neighbours.nearest_vectors(table.repartition(4), F.col("vec_id") % 20 == 0))
    assert got == brute(ids, np.float64(rows), [i for i in ids if i % 20 == 0])


@pytest.mark.parametrize("block", [4096, 150])
def test_recall_with_learned_partitions(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "PARTITION_ROWS", 300)
    monkeypatch.setattr(neighbours, "TRAINING_ROWS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    rows = np.float32(rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.5 * rng.normal(size=(3000, 16)))
    table = spark.createDataFrame([*enumerate(rows.tolist())], "vec_id long, embedding array<float>").repartition(4)
    got = found(neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0))
    expected = brute(list(range(3000)), np.float64(rows), range(0, 3000, 20))
    assert got.keys() == expected.keys() and all(len(g) == 20 for g in got.values())
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 20 for q in got])
    assert recall >= 0.93
    scores = {(q, i): s for q in got for i, s in expected[q]}
    assert all(scores.get((q, i), s) == s for q in got for i, s in got[q])


def test_small_tables_are_routed_too(spark):
    rng = np.random.default_rng(6)
    rows = np.float32(rng.normal(size=(30, 24))[rng.integers(0, 30, 2000)] + 0.4 * rng.normal(size=(2000, 24)))
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>, part int, score int")
    router = neighbours.fit_router(table, 2000)
    assert router.output.shape[1] == 2 and router.probes <= 2
    assert np.bincount(router.chances(np.float64(rows)).argmax(axis=1)).min() > 500
    got = found(neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0))
    expected = brute(list(range(2000)), np.float64(rows), range(0, 2000, 20))
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]) >= 0.95


def test_halves_are_balanced():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1000, 6))
    label = neighbours.balanced_partitions(neighbours.neighbour_graph(rows), 8, rng)
    assert np.bincount(label).tolist() == [125] * 8


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert found(neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0)) == {0: [(1, 3.0)]}
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
