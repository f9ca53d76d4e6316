"""Tree contributions against Shapley values worked out over all feature subsets."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest

from riskweave.operators import tree_attribution as T

COLUMNS = ["tree", "node", "position", "threshold", "left_node", "right_node", "leaf_value", "cover"]
NODES = pd.DataFrame([
    (0, 0, 0, 0.5, 1, 2, 0.0, 10.0), (0, 1, 1, 0.0, 3, 4, 0.0, 6.0), (0, 2, 0, 2.0, 5, 6, 0.0, 4.0), (0, 3, -1, 0.0, -1, -1, 1.0, 2.0),
    (0, 4, -1, 0.0, -1, -1, -2.0, 4.0), (0, 5, 2, 1.0, 7, 8, 0.0, 3.0), (0, 6, -1, 0.0, -1, -1, 0.7, 1.0),
    (0, 7, -1, 0.0, -1, -1, 3.0, 1.0), (0, 8, -1, 0.0, -1, -1, -1.0, 2.0), (1, 0, -1, 0.0, -1, -1, 0.25, 10.0),
], columns=COLUMNS)


def output(nodes, x, known, node=0):
    """Expected output of one tree when only ``known`` features are seen."""
    r = nodes.loc[node]
    if r.position < 0:
        return r.leaf_value
    left, right = int(r.left_node), int(r.right_node)
    if r.position in known:
        return output(nodes, x, known, left if x[int(r.position)] <= r.threshold else right)
    return sum(output(nodes, x, known, n) * nodes.loc[n].cover for n in (left, right)) / r.cover


def test_contributions_equal_all_subsets():
    trees = [t.set_index("node") for _, t in NODES.groupby("tree")]
    x = np.random.default_rng(1).normal(size=(40, 3)) * 2
    tables, base = T.leaf_tables(NODES)
    got = T.contributions(x, tables)
    whole = lambda row, known: sum(output(t, row, known) for t in trees)
    for row, found in zip(x, got):
        for j in range(3):
            others = [f for f in range(3) if f != j]
            want = sum(factorial(k) * factorial(2 - k) / 6 * (whole(row, {*s, j}) - whole(row, set(s)))
                       for k in range(3) for s in combinations(others, k))
            assert found[j] == pytest.approx(want)
        assert base + found.sum() == pytest.approx(whole(row, {0, 1, 2}))
