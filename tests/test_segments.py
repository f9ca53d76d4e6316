"""Segments: silhouette and centres against DuckDB and brute force, k-means laws, Ward merges."""

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.functions.ranking import hash_place, with_lowest


def _ward_brute(points, k):
    """Ward merges from singletons, recomputing the merge cost from scratch each time."""
    groups = [[i] for i in range(len(points))]
    while len(groups) > k:
        best = None
        for i in range(len(groups)):
            for j in range(i + 1, len(groups)):
                a, b = points[groups[i]], points[groups[j]]
                union = np.vstack([a, b])
                cost = ((union - union.mean(0)) ** 2).sum() - ((a - a.mean(0)) ** 2).sum() - ((b - b.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        groups[i] += groups.pop(j)
    return sorted(sorted(g) for g in groups)


def _exact_ward(x, k):
    """Ward from single rows, updating a table of merge costs after each merge."""
    cost = ((x * x).sum(1)[:, None] + (x * x).sum(1) - 2 * x @ x.T) / 2
    np.fill_diagonal(cost, np.inf)
    size, group = np.ones(len(x)), np.arange(len(x))
    for _ in range(len(x) - k):
        a, b = np.unravel_index(cost.argmin(), cost.shape)
        total = size[a] + size[b] + size
        cost[a] = ((size[a] + size) * cost[a] + (size[b] + size) * cost[b] - size * cost[a, b]) / total
        cost[a, a] = np.inf
        cost[:, a] = cost[a]
        cost[b] = cost[:, b] = np.inf
        size[a] += size[b]
        group[group == b] = a
    return group


def _line_silhouette(x, label):
    """Mean silhouette of two clusters on a line, from sums over the sorted points."""
    sums = []
    for c in (0, 1):
        points = np.sort(x[label == c])
        before, below = np.append(0, np.cumsum(points)), np.searchsorted(points, x)
        sums.append(x * (2 * below - len(points)) + before[-1] - 2 * before[below])
    sizes = np.bincount(label)
    own = np.choose(label, sums) / (sizes[label] - 1)
    other = np.choose(1 - label, sums) / sizes[1 - label]
    return ((other - own) / np.maximum(own, other)).mean()


def test_only_few_rows_are_sorted_for_the_lowest_draws(spark):
    rows = spark.range(20_000).withColumn("draw", F.xxhash64("id"))
    few = with_lowest(rows, hash_place(F.col("draw")), 500)
    assert few.count() < 1500
    lowest = [r["id"] for r in rows.orderBy("draw").limit(500).collect()]
    assert [r["id"] for r in few.orderBy("draw").limit(500).collect()] == lowest
    # equal draws: too few may lie below the bound, then all rows stay
    alike = rows.withColumn("draw", F.lit(2**62))
    assert with_lowest(alike, hash_place(F.col("draw")), 500).count() == 20_000
