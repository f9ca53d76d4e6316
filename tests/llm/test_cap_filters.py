import numpy as np
import pytest

from riskweave.llm import cap_filters


def brute(rows, least=0.9, kind=np.float32):
    """Links and components of all pairs, one by one group of vectors at a time."""
    ids = sorted({i for i, v in rows if i is not None})
    vector = {i: v for i, v in rows if i is not None}
    good = [i for i in ids if vector[i] is not None and len(vector[i]) == 16 and None not in vector[i]
            and np.isfinite(vector[i]).all() and any(vector[i])]
    x = np.array([vector[i] for i in good], dtype=kind).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    links = dict.fromkeys(ids, 0) | {i: int(row.sum()) - 1 for i, row in zip(good, linked)}
    component = {i: i for i in ids}
    for _ in range(len(good)):
        after = {good[a]: min(component[good[b]] for b in np.flatnonzero(row)) for a, row in enumerate(linked)}
        if all(component[i] == c for i, c in after.items()):
            break
        component |= after
    return links, component


@pytest.mark.parametrize("block", [1024, 30])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(cap_filters, "BLOCK_ROWS", block)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(60, 16))
    near = [c + rng.normal(scale=0.12, size=16) for c in centres for _ in range(rng.integers(1, 12))]
    hot = [centres[0] + rng.normal(scale=0.05, size=16) for _ in range(150)]
    vectors = [np.float32(v).tolist() for v in [*near, *hot, *rng.normal(size=(200, 16))]]
    vectors += vectors[:5] * 3 + [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    ids = rng.permutation(5000)[: len(vectors)].tolist()
    rows = [*zip(ids, vectors)]
    table = spark.createDataFrame([*rows, rows[0], (None, vectors[0])], "vec_id long, embedding array<float>")
    found = cap_filters.near_duplicate_vectors(table.repartition(5)).collect()
    assert len(found) == len(rows) + 2
    links, component = brute(rows)
    got = {r.vec_id: r for r in found}
    assert got.pop(None).component_id is None
    right = [got[i].n_links == links[i] and got[i].component_id == component[i] for i in links]
    assert np.mean(right) > 0.98
    assert all(r.n_links <= links[i] and r.kept == (i == r.component_id) for i, r in got.items())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cap_filters.near_duplicate_vectors(empty).count() == 0


def test_copies_of_doubles_link(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(30, 16)).tolist()
    rows = [*enumerate(vectors + vectors[:5])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in cap_filters.near_duplicate_vectors(table).collect()}
    links, component = brute(rows, kind=np.float64)
    assert found == {i: (links[i], component[i]) for i in links} and found[32] == (1, 2)


def test_a_common_direction_does_not_fill_filters():
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(20_000, 64)) + 1.2 * np.ones(64)  # a mean cosine of about 0.6
    near = rows[:400] + rng.normal(size=(400, 64)) * 0.5
    unit, near = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, near))
    linked = np.flatnonzero((unit[:400] * near).sum(axis=1) >= 0.9)
    filters = cap_filters.CapFilters.fit(len(unit), unit[:4096])
    found = filters.decode(unit)
    sizes = np.bincount(np.unique(np.concatenate(found), return_inverse=True)[1])
    assert sizes.max() < 0.05 * len(unit)
    shared = [len(np.intersect1d(found[i], other)) > 0 for i, other in zip(linked, filters.decode(near[linked]))]
    assert len(linked) > 300 and np.mean(shared) >= 0.95
