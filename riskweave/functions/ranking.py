"""Ranks and running sums over very large groups.

A window partitioned only by a class or model label puts a whole class in
one task. These helpers cut the ordering key into ordered buckets, total
each bucket, accumulate the few bucket totals into offsets, and then
window within (group, bucket), adding the offset. Each window partition
holds about ``rows_per_bucket`` rows whatever the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 20_000


def hash_place(draw: Column) -> Column:
    """Where a 64-bit hash lies among all, 0 to 1."""
    return draw / F.lit(2.0**64) + F.lit(0.5)


def with_lowest(df: DataFrame, place: Column, n: int) -> DataFrame:
    """Few rows of ``df``, the ``n`` of lowest ``place`` among them, for a draw that is uniform in 0 to 1.

    What sorts them then reads about 2 n rows in all, not n from every partition.
    """
    total = df.count()
    if total <= 2 * n:
        return df
    few = df.where(place < F.lit(2 * n / total))
    return few if few.count() >= n else df


def _bucket_count(df: DataFrame, partition_cols: list[str], rows_per_bucket: int) -> int:
    counts = df.groupBy(*partition_cols).count() if partition_cols else df.groupBy().count()
    biggest = counts.agg(F.max("count")).first()[0] or 0
    return max(1, min(MAX_BUCKETS, math.ceil(biggest / rows_per_bucket)))


def _with_bucket(df, partition_cols, order_col, descending, uniform, n_buckets):
    """Add ``_b`` so that bucket order follows the (ascending or descending) order of ``order_col``."""
    v = F.col(order_col)
    if n_buckets == 1:
        return df.withColumn("_b", F.lit(0))
    if uniform:
        b = F.least(F.floor(v * F.lit(n_buckets)).cast("int"), F.lit(n_buckets - 1))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        accuracy = max(10_000, 10 * n_buckets)
        if partition_cols:
            bounds = df.groupBy(*partition_cols).agg(F.percentile_approx(v, probs, accuracy).alias("_bounds"))
            df = df.join(bounds, partition_cols, "inner")
        else:
            # One global list of at most MAX_BUCKETS values: inline it as a literal.
            edges = df.agg(F.percentile_approx(v, probs, accuracy)).first()[0] or []
            df = df.withColumn("_bounds", F.array(*[F.lit(float(e)) for e in edges]))
        b = F.size(F.filter(F.col("_bounds"), lambda x: x < v))
        df = df.withColumn("_b", b).drop("_bounds")
        b = F.col("_b")
    if descending:
        b = F.lit(n_buckets - 1) - b
    return df.withColumn("_b", b)


def _offsets(df, partition_cols, agg_exprs, names):
    totals = df.groupBy(*partition_cols, "_b").agg(*agg_exprs)
    w = Window.partitionBy(*partition_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *partition_cols, "_b", *[F.coalesce(F.sum(n).over(w), F.lit(0)).alias(f"_off_{n}") for n in names]
    )


def bucketed_row_number(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    out: str = "rank",
    descending: bool = False,
    uniform: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """0-based row number within ``partition_cols`` ordered by ``order_cols``.

    ``order_cols[0]`` decides the buckets; set ``uniform`` when it is a
    draw in (0, 1), so buckets are equal-width slices with no sketch.
    Later order columns only break ties.
    """
    n_buckets = _bucket_count(df, partition_cols, rows_per_bucket)
    df = _with_bucket(df, partition_cols, order_cols[0], descending, uniform, n_buckets)
    offsets = _offsets(df, partition_cols, [F.count(F.lit(1)).alias("n")], ["n"])
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    w = Window.partitionBy(*partition_cols, "_b").orderBy(*order)
    return (
        df.join(offsets, [*partition_cols, "_b"], "inner")
        .withColumn(out, F.col("_off_n") + F.row_number().over(w) - F.lit(1))
        .drop("_b", "_off_n")
    )


def bucketed_running_sum(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    with_index: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Inclusive running sums ``cum_<c>`` of ``sum_cols`` within ``partition_cols`` along ``order_col``.

    Rows must be distinct in (partition, order_col) (group ties first), so
    the running sum at a row is well defined. ``with_index`` adds a 0-based
    position column.
    """
    n_buckets = _bucket_count(df, partition_cols, rows_per_bucket)
    df = _with_bucket(df, partition_cols, order_col, descending, False, n_buckets)
    names = list(sum_cols) + (["_one"] if with_index else [])
    if with_index:
        df = df.withColumn("_one", F.lit(1).cast("long"))
    offsets = _offsets(df, partition_cols, [F.sum(c).alias(c) for c in names], names)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(*partition_cols, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.join(offsets, [*partition_cols, "_b"], "inner")
    cols = {f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(w) for c in sum_cols}
    if with_index:
        cols[with_index] = F.col("_off__one") + F.sum("_one").over(w) - F.lit(1)
    return df.withColumns(cols).drop("_b", *[f"_off_{n}" for n in names], *(["_one"] if with_index else []))
