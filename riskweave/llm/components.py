"""Connected components of links between documents or vectors, as Spark joins and sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import stored

#: Rows of two or three numbers that are still sent to every executor instead of shuffling the other side.
BROADCAST_ROWS = 2_000_000


def sized(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its counted rows stay within the bound."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def components(links: DataFrame) -> DataFrame:
    """id and component_id, the smallest id reachable, for every id in ``links`` (columns a and b).

    Each round points every id to its smallest neighbour, follows the pointers
    to their ends, and carries on with the links between different ends. Only
    row counts reach the driver.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    while True:
        both = links.union(links.select("b", "a"))
        ends = stored(
            both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("end")), "ends"
        )
        while True:
            onward = ends.select(F.col("id").alias("end"), F.col("end").alias("next"))
            jumped = stored(ends.join(onward, "end").select("id", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved")), "ends")
            ends = jumped.select("id", "end")
            if jumped.where("moved").isEmpty():
                break
        moved = ends.select(F.col("id").alias("component_id"), "end")
        if labels is None:
            labels = ends.select("id", F.col("end").alias("component_id"))
        else:
            labels = labels.join(moved, "component_id", "left").select(
                "id", F.coalesce("end", "component_id").alias("component_id")
            )
        left, right = (ends.select(F.col("id").alias(side), F.col("end").alias(f"{side}_end")) for side in "ab")
        links = stored(
            links.join(left, "a").join(right, "b").where("a_end != b_end")
            .select(F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(),
            "links",
        )
        if links.isEmpty():
            return labels


def linked_roots(linked: np.ndarray) -> np.ndarray:
    """For a square table of links, the smallest row that each row can reach."""
    root = np.arange(len(linked))
    linked = linked | linked.T | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, root, len(root)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
