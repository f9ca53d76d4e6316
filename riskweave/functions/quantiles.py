"""Exact quantiles without holding a column in one task.

``percentile`` keeps every distinct value of a group in one hash map, and
``percentile_approx`` is only approximate. ``exact_quantiles`` gets exact
order statistics in a few passes, each a map-side-combined aggregate:

1. count, min, max and a Greenwald-Khanna sketch (``percentile_approx``)
   per column give, for every requested probability, a value bracket
   that must contain the two order statistics around the target rank;
2. one aggregate counts the rows below and inside every bracket (and
   checks it; a failed bracket is widened to the column's full range);
   brackets still holding more than ``max_bracket_rows`` rows are
   narrowed by another sketch over their own rows, and counted again,
   until they hold fewer or only a few values shared by many rows;
3. the rows inside the brackets are reduced to (value, count) pairs and a
   window per bracket, bounded by the bracket size, finds the values at
   the target ranks. Only those values reach the driver.

Interpolation is linear between the order statistics at positions
floor(h) and floor(h) + 1 with h = (n - 1) p.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Partial sketches of a column that meet in one task, at most.
PARTIAL_SKETCHES = 64


def column_sketches(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(place, n, least, most, found) for each of ``columns``, by its place in that list: values, extremes and approximate quantiles.

    A sketch of a column takes up to a megabyte for every task that reads rows.
    Each column's are merged in a task of their own, and few tasks make them.
    """
    values = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)])
    return df.coalesce(PARTIAL_SKETCHES).select(F.explode(values).alias("v")).select("v.*").groupBy("place").agg(
        F.count("x").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"),
        F.percentile_approx("x", probs, accuracy).alias("found"))


def _sketch_probs(probs: list[float], eps: float) -> list[float]:
    out = set()
    for p in probs:
        out.add(max(0.0, p - eps))
        out.add(min(1.0, p + eps))
    return sorted(out)


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    accuracy: int = 10_000,
    max_bracket_rows: int = 2_000_000,
    persist: bool = True,
) -> dict[tuple[str, float], float | None]:
    """Exact linearly interpolated quantiles of non-null values, as ``{(column, p): value}``."""
    columns = list(columns)
    probs = [float(p) for p in probs]
    eps = 2.0 / accuracy
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sprobs = _sketch_probs(probs, eps)
        first = {r["place"]: r for r in column_sketches(data, data.columns, sprobs, accuracy).collect()}
        result: dict[tuple[str, float], float | None] = {}
        tasks = []
        for i, name in enumerate(columns):
            n = first[i]["n"] if i in first else 0
            if not n:
                for p in probs:
                    result[(name, p)] = None
                continue
            sketch = dict(zip(sprobs, first[i]["found"]))
            mn, mx = first[i]["least"], first[i]["most"]
            for p in probs:
                h = (n - 1) * p
                r0 = int(math.floor(h))
                r1 = min(r0 + 1, n - 1)
                lo = mn if p - eps <= 0 else sketch[max(0.0, p - eps)]
                hi = mx if p + eps >= 1 else sketch[min(1.0, p + eps)]
                tasks.append({"col": i, "name": name, "p": p, "n": n, "r0": r0, "r1": r1,
                              "frac": h - r0, "lo": float(lo), "hi": float(hi), "mn": float(mn), "mx": float(mx)})
        if not tasks:
            return result

        while True:
            aggs = []
            for t, task in enumerate(tasks):
                c = F.col(f"c{task['col']}")
                aggs.append(F.count_if(c < F.lit(task["lo"])).alias(f"b{t}"))
                aggs.append(F.count_if(c.between(F.lit(task["lo"]), F.lit(task["hi"]))).alias(f"i{t}"))
            counts = data.agg(*aggs).first()
            narrow = []
            for t, task in enumerate(tasks):
                below, inside = counts[f"b{t}"], counts[f"i{t}"]
                if below > task["r0"] or below + inside < task["r1"] + 1:
                    task["lo"], task["hi"], task["settled"] = task["mn"], task["mx"], True
                    task["below"], task["inside"] = 0, task["n"]
                else:
                    task["below"], task["inside"] = below, inside
                if task["inside"] > max_bracket_rows and task["lo"] < task["hi"] and not task.get("settled"):
                    narrow.append(t)
            if not narrow:
                break
            aggs = []
            rel = {}
            for t in narrow:
                task = tasks[t]
                c = F.col(f"c{task['col']}")
                m = task["inside"]
                q0 = (task["r0"] - task["below"]) / max(m - 1, 1)
                q1 = (task["r1"] - task["below"]) / max(m - 1, 1)
                rel[t] = (max(0.0, q0 - eps), min(1.0, q1 + eps))
                inside = F.when(c.between(F.lit(task["lo"]), F.lit(task["hi"])), c)
                aggs.append(F.percentile_approx(inside, list(rel[t]), accuracy).alias(f"s{t}"))
            sk = data.agg(*aggs).first()
            for t in narrow:
                task = tasks[t]
                new_lo, new_hi = sk[f"s{t}"]
                before = task["lo"], task["hi"]
                if rel[t][0] > 0:
                    task["lo"] = float(new_lo)
                if rel[t][1] < 1:
                    task["hi"] = float(new_hi)
                # a bracket that no longer narrows holds a few values shared by many rows
                task["settled"] = before == (task["lo"], task["hi"])

        picks = []
        for t, task in enumerate(tasks):
            c = F.col(f"c{task['col']}")
            picks.append(F.when(c.between(F.lit(task["lo"]), F.lit(task["hi"])),
                                F.struct(F.lit(t).alias("t"), c.alias("v"))))
        spark = df.sparkSession
        task_df = spark.createDataFrame(
            [(t, task["below"], task["r0"], task["r1"]) for t, task in enumerate(tasks)],
            "t int, below long, r0 long, r1 long",
        )
        grouped = (
            data.select(F.explode(F.array_compact(F.array(*picks))).alias("x"))
            .select("x.t", "x.v")
            .groupBy("t", "v")
            .count()
        )
        w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        located = (
            grouped.withColumn("end", F.sum("count").over(w))
            .join(F.broadcast(task_df), "t")
            .withColumn("start", F.col("below") + F.col("end") - F.col("count"))
            .withColumn("stop", F.col("below") + F.col("end"))
            .where(
                ((F.col("r0") >= F.col("start")) & (F.col("r0") < F.col("stop")))
                | ((F.col("r1") >= F.col("start")) & (F.col("r1") < F.col("stop")))
            )
            .select("t", "v", "start", "stop")
            .collect()
        )
        found: dict[int, dict[str, float]] = {}
        for row in located:
            task = tasks[row["t"]]
            d = found.setdefault(row["t"], {})
            if row["start"] <= task["r0"] < row["stop"]:
                d["v0"] = row["v"]
            if row["start"] <= task["r1"] < row["stop"]:
                d["v1"] = row["v"]
        for t, task in enumerate(tasks):
            v0, v1 = found[t]["v0"], found[t]["v1"]
            result[(task["name"], task["p"])] = v0 + (v1 - v0) * task["frac"]
        return result
    finally:
        if persist:
            data.unpersist()
