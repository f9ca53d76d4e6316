"""Shapley contributions of a fitted tree ensemble, path-dependent: a hidden feature splits rows by training cover.

A leaf adds its value to every row that meets the conditions on its path. Its
contribution to a feature depends only on which of the path's few features a
row satisfies, so each leaf gets a small table of contributions per such
pattern, and a batch of rows looks its patterns up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .explain import feature_columns


@dataclass(frozen=True)
class LeafTable:
    """Conditions of one leaf's path by feature (low < value ≤ high), and contributions by pattern of those met."""

    features: list[int]
    low: np.ndarray
    high: np.ndarray
    contributions: np.ndarray  # (2**features, features)


def leaf_table(value: float, path: dict[int, tuple[float, float, float]]) -> LeafTable:
    """``path`` maps each feature to its low and high bound and the share of cover that follows the path at its splits."""
    features, d = sorted(path), len(path)
    share = np.array([path[f][2] for f in features])
    met = (np.arange(2**d)[:, None] >> np.arange(d) & 1).astype(np.float64)
    weights = np.array([factorial(k) * factorial(d - 1 - k) / factorial(d) for k in range(d)])
    table = np.zeros((2**d, d))
    for j in range(d):
        known = np.ones((2**d, 1))  # column k: the sum over all sets of k known features besides j
        for i in range(d):
            if i != j:
                known = np.pad(known * share[i], ((0, 0), (0, 1))) + np.pad(known * met[:, i:i + 1], ((0, 0), (1, 0)))
        table[:, j] = value * (met[:, j] - share[j]) * (known @ weights)
    return LeafTable(features, np.array([path[f][0] for f in features]), np.array([path[f][1] for f in features]), table)


def leaf_tables(nodes: pd.DataFrame) -> tuple[list[LeafTable], float]:
    """All leaves of an ensemble given as one row per node, and its mean output over the training cover."""
    tables, base = [], 0.0
    for _, tree in nodes.groupby("tree"):
        rows = {r.node: r for r in tree.itertuples(index=False)}
        open_paths = [(rows[0], {})]
        while open_paths:
            node, path = open_paths.pop()
            if node.position < 0:
                base += node.leaf_value * node.cover / rows[0].cover
                if path:
                    tables.append(leaf_table(node.leaf_value, path))
                continue
            low, high, share = path.get(node.position, (-np.inf, np.inf, 1.0))
            for child, bounds in ((rows[node.left_node], (low, min(high, node.threshold))),
                                  (rows[node.right_node], (max(low, node.threshold), high))):
                open_paths.append((child, path | {node.position: (*bounds, share * child.cover / node.cover)}))
    return tables, base


def contributions(x: np.ndarray, tables: list[LeafTable]) -> np.ndarray:
    """One contribution per row and feature; with the mean output they add up to the ensemble's log-odds."""
    out = np.zeros((x.shape[1], len(x)))
    columns = np.ascontiguousarray(x.T)
    for leaf in tables:
        pattern = np.zeros(len(x), dtype=np.int64)
        for j, f in enumerate(leaf.features):
            pattern |= ((columns[f] > leaf.low[j]) & (columns[f] <= leaf.high[j])).astype(np.int64) << j
        for j, f in enumerate(leaf.features):
            out[f] += leaf.contributions[pattern, j]
    return out.T


def tree_attribution(encoded: DataFrame, nodes: pd.DataFrame, names: list[str], key: str = "patient_id") -> DataFrame:
    """(key, position, feature, value, attribution), one row per key and encoded feature."""
    context = encoded.sparkSession.sparkContext
    tables = context.broadcast(leaf_tables(nodes)[0])
    rows = encoded.select(key, F.array(*feature_columns(encoded, names)).alias("value"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(attribution=list(contributions(np.stack(pdf["value"].to_numpy()), tables.value)))

    found = rows.mapInPandas(run, f"{key} string, value array<double>, attribution array<double>")
    named = F.array(*[F.lit(n) for n in names])
    return found.select(key, F.posexplode(F.arrays_zip(named.alias("feature"), "value", "attribution")).alias("position", "x")).select(
        key, "position", "x.*")
