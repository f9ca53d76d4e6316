"""Splits, folds, samples and class weights that depend only on (seed, key).

Every random choice is a keyed draw, so reruns and any partitioning give
the same result. Exact per-class quotas need a rank within each class;
``bucketed_row_number`` computes it without putting a class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.draws import keyed_uniform
from ..functions.ranking import bucketed_row_number, with_lowest
from ..schema import KEY, TARGET


def class_counts(df: DataFrame, label: str = TARGET) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def largest_remainder_quotas(counts: dict, total_take: int) -> dict:
    """Share ``total_take`` among classes in proportion to their counts.

    Each class first gets floor(take·n_c/n); the rest go one each to the
    largest fractional remainders (ties to the smaller class value).
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total_take * k) // n for c, k in counts.items()}
    rem = {c: (total_take * k) % n for c, k in counts.items()}
    missing = total_take - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:missing]:
        base[c] += 1
    return base


def _quota_expr(label: str, quotas: dict) -> F.Column:
    expr = None
    for c, q in quotas.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def ranked_within_class(df: DataFrame, seed: int, salt: str, key: str = KEY, label: str = TARGET) -> DataFrame:
    """Adds ``_rank``: 0-based position of the row's keyed draw within its class."""
    drawn = df.withColumn("_u", keyed_uniform(seed, salt, key))
    return bucketed_row_number(drawn, [label], ["_u", key], out="_rank", uniform=True).drop("_u")


def stratified_split(df: DataFrame, seed: int = 42, test_share: float = 0.2,
                     key: str = KEY, label: str = TARGET) -> DataFrame:
    """Adds ``split`` ('train'/'test'): test size ceil(share·n), shared among classes by largest remainder."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    test_total = math.ceil(round(test_share * n, 9))
    quotas = largest_remainder_quotas(counts, test_total)
    ranked = ranked_within_class(df, seed, "split", key, label)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < _quota_expr(label, quotas), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = KEY, label: str = TARGET) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = ranked_within_class(df, seed, "fold", key, label)
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(k)).cast("int")).drop("_rank")


def sample_n(df: DataFrame, n: int, seed: int = 42, key: str = KEY) -> DataFrame:
    """Exactly min(n, rows) rows, each key equally likely: the n smallest keyed draws."""
    drawn = with_lowest(df.withColumn("_u", keyed_uniform(seed, "sample", key)), F.col("_u"), n)
    ranked = bucketed_row_number(drawn, [], ["_u", key], out="_rank", uniform=True)
    return ranked.where(F.col("_rank") < F.lit(n)).drop("_u", "_rank")


def balanced_weights(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Per class: rows and weight n / (classes × class rows)."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    return counts.select(
        "label", "n_rows",
        (F.sum("n_rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_rows"))).cast("double").alias("weight"),
    )


def positive_weight(df: DataFrame, label: str = TARGET) -> DataFrame:
    """One row: negatives, positives and their ratio (the weight of a positive row)."""
    return df.agg(
        F.count_if(F.col(label) == 0).alias("n_negative"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
    ).withColumn("positive_weight", F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive").cast("double")))


def with_balanced_weight(df: DataFrame, label: str = TARGET, out: str = "weight") -> DataFrame:
    """Row weight n / (classes × class count), joined from the per-class table (a few rows)."""
    w = balanced_weights(df, label).select(F.col("label").alias(label), F.col("weight").alias(out))
    return df.join(F.broadcast(w), label, "left")


def with_positive_weight(df: DataFrame, label: str = TARGET, out: str = "weight") -> DataFrame:
    """Positives weigh negatives / positives, negatives weigh 1."""
    ratio = positive_weight(df, label).first()["positive_weight"] or 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(ratio))).otherwise(F.lit(1.0)))
