"""Cohort profiling: overview, describe, missingness, class contrasts, correlations, densities.

Wide statistics are computed with one ``agg`` holding an expression per
column (one scan, partial aggregation per task); long, per-value results
come from ``explode`` of (name, value) structs followed by a grouped
aggregate. Nothing here collects raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pearson, round_half_even
from ..functions.quantiles import exact_quantiles
from ..schema import TARGET
from .cleaning import most_frequent


def _long(df: DataFrame, columns, ids=(), name="column_name", value="value", cast="double") -> DataFrame:
    """Unpivot ``columns`` to (ids..., name, value) rows in one scan."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in columns]
    return df.select(*ids, F.explode(F.array(*structs)).alias("_x")).select(*ids, f"_x.{name}", f"_x.{value}")


def _labelled(df: DataFrame, target: str) -> DataFrame:
    return df.withColumn("label", F.col(target))


def overview(raw: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows, distinct keys, width, null cells and repeated rows of a table as stored."""
    n_cols = len(raw.columns)
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in raw.columns), F.lit(0))
    totals = raw.agg(F.count(F.lit(1)).alias("n_rows"), null_cells.cast("long").alias("n_missing_cells"))
    keys = raw.select(key).distinct().agg(F.count(F.lit(1)).alias("n_distinct_patients"))
    row = totals.first()
    n_distinct = keys.first()[0]
    return raw.sparkSession.createDataFrame(
        [(row["n_rows"], n_distinct, n_cols, row["n_missing_cells"], row["n_rows"] - n_distinct)],
        "n_rows long, n_distinct_patients long, n_columns int, n_missing_cells long, n_repeated_rows long",
    )


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles and max per numeric column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    q = exact_quantiles(df, list(columns), [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        n = row[f"{c}__n"]
        rows.append((c, n, row[f"{c}__mean"], row[f"{c}__std"] if n and n >= 2 else None, row[f"{c}__min"],
                     q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], row[f"{c}__max"]))
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )


def describe_categorical(df: DataFrame, columns) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and its count per column."""
    found = most_frequent(df, columns)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percent (2 dp) per column with nulls, largest first."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.select("__n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in cols
    ])).alias("x")).select("__n", "x.*")
    return (
        long.where(F.col("n_missing") > 0)
        .select("column_name", "n_missing",
                round_half_even(F.col("n_missing") / F.col("__n") * F.lit(100.0), 2).alias("pct_missing"))
        .orderBy(F.col("n_missing").desc(), F.col("column_name").asc())
    )


def class_distribution(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows per class, share of all rows (2 dp) and the class-0 to class-1 ratio (2 dp)."""
    counts = df.groupBy(F.col(target).alias("label")).agg(F.count(F.lit(1)).alias("n_patients"))
    everything = Window.partitionBy()
    return counts.select(
        "label",
        "n_patients",
        round_half_even(F.col("n_patients") / F.sum("n_patients").over(everything) * F.lit(100.0), 2).alias("pct"),
        round_half_even(
            F.try_divide(
                F.max(F.when(F.col("label") == 0, F.col("n_patients"))).over(everything).cast("double"),
                F.max(F.when(F.col("label") == 1, F.col("n_patients"))).over(everything).cast("double"),
            ),
            2,
        ).alias("low_to_high"),
    )


def class_contrast(df: DataFrame, columns, target: str = TARGET) -> DataFrame:
    """Class means (2 dp), their difference and relative difference from the rounded means."""
    means = df.agg(*[
        F.avg(F.when(F.col(target) == lbl, F.col(c).cast("double"))).alias(f"{c}__{lbl}")
        for c in columns for lbl in (0, 1)
    ])
    long = means.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 round_half_even(F.col(f"{c}__0"), 2).alias("mean_low"),
                 round_half_even(F.col(f"{c}__1"), 2).alias("mean_high"))
        for c in columns
    ])).alias("x")).select("x.*")
    long = long.withColumn("delta", round_half_even(F.col("mean_high") - F.col("mean_low"), 2))
    return long.withColumn(
        "delta_pct", round_half_even(F.try_divide(F.col("delta"), F.col("mean_low")) * F.lit(100.0), 1)
    )


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation and pairwise-complete row count for every ordered pair.

    One scan groups rows by their pattern of missing columns and sums each
    column and each product of two columns (plain sums, one buffer each,
    combined map-side), measured from the column's mean so that no digits are
    lost. Rows sharing a pattern are complete for the same pairs, so a pair's
    moments are the sums over the patterns where both columns are present;
    tasks add those up for their own patterns first.
    """
    cols = list(columns)
    k = len(cols)
    centre = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    xs = [F.col(c).cast("double") - F.lit(centre[i] or 0.0) for i, c in enumerate(cols)]
    mask = F.lit(0).cast("long")
    for i, x in enumerate(xs):
        mask = mask + F.when(x.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    sums = [F.sum(F.coalesce(x, F.lit(0.0))).alias(f"s{i}") for i, x in enumerate(xs)]
    prods = [F.sum(F.coalesce(xs[i] * xs[j], F.lit(0.0))).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    per_mask = df.groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"), *sums, *prods)
    first, second = np.triu_indices(k)

    def add_up(batches):
        total = np.zeros((6, len(first)))
        for pdf in batches:
            masks, n = pdf["mask"].to_numpy(), pdf["n"].to_numpy(dtype=np.float64)
            s = pdf[[f"s{i}" for i in range(k)]].to_numpy()
            p = pdf[[f"p{i}_{j}" for i, j in zip(first, second)]].to_numpy()
            squares = pdf[[f"p{i}_{i}" for i in range(k)]].to_numpy()
            full = ((masks[:, None] >> first) & 1 == 0) & ((masks[:, None] >> second) & 1 == 0)
            for row, values in enumerate((n[:, None], s[:, first], s[:, second], squares[:, first], squares[:, second], p)):
                total[row] += np.where(full, values, 0.0).sum(axis=0)
        yield pd.DataFrame({"i": first, "j": second, **dict(zip(("n", "sa", "sb", "saa", "sbb", "sab"), total))})

    moments = per_mask.mapInPandas(add_up, "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double")
    moments = moments.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    # Without rows every pair still has its line.
    pairs = df.sparkSession.createDataFrame([(int(i), int(j)) for i, j in zip(first, second)], "i int, j int")
    out = []
    for r in pairs.join(moments, ["i", "j"], "left").fillna(0.0).collect():
        corr = None
        if r["n"] > 1:
            sxx, syy = r["saa"] - r["sa"] ** 2 / r["n"], r["sbb"] - r["sb"] ** 2 / r["n"]
            # a variance at rounding level of the second moment is a constant column
            if sxx > 1e-12 * r["saa"] and syy > 1e-12 * r["sbb"]:
                corr = (r["sab"] - r["sa"] * r["sb"] / r["n"]) / math.sqrt(sxx * syy)
        a, b = cols[r["i"]], cols[r["j"]]
        out += [(x, y, corr, int(r["n"])) for x, y in dict.fromkeys([(a, b), (b, a)])]
    return df.sparkSession.createDataFrame(out, "column_a string, column_b string, corr double, n_pairs bigint")


def target_correlations(df: DataFrame, columns, target: str = TARGET) -> DataFrame:
    """Correlation of each column with the outcome, most protective first."""
    wide = df.agg(*[pearson(c, target).alias(c) for c in columns])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("corr")) for c in columns
    ])).alias("x")).select("x.*")
    return long.withColumn(
        "direction", F.when(F.col("corr") > 0, F.lit("risk")).otherwise(F.lit("protective"))
    ).orderBy(F.col("corr").asc_nulls_last(), "column_name")


def flag_prevalence(df: DataFrame, flags, target: str = TARGET) -> DataFrame:
    """Percent (1 dp) of each class's rows with each flag set."""
    means = df.groupBy(F.col(target).alias("label")).agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in flags])
    long = _long(means, flags, ids=("label",), name="flag", value="mean")
    return long.select("flag", "label", round_half_even(F.col("mean") * F.lit(100.0), 1).alias("pct"))


def crosstab_percent(df: DataFrame, column: str, levels, target: str = TARGET) -> DataFrame:
    """Outcome counts and row percentages per level, in the given order; absent levels kept."""
    spark = df.sparkSession
    order = spark.createDataFrame([(v, i) for i, v in enumerate(levels)], f"{column} string, level_order int")
    counts = (
        df.where(F.col(column).isin(list(levels)))
        .groupBy(column)
        .agg(F.count_if(F.col(target) == 0).alias("n_low"), F.count_if(F.col(target) == 1).alias("n_high"))
    )
    out = order.join(F.broadcast(counts), column, "left").select(
        column, "level_order",
        F.coalesce("n_low", F.lit(0)).cast("long").alias("n_low"),
        F.coalesce("n_high", F.lit(0)).cast("long").alias("n_high"),
    )
    total = F.col("n_low") + F.col("n_high")
    return out.select(
        "*",
        round_half_even(F.try_divide(F.col("n_low").cast("double"), total) * F.lit(100.0), 2).alias("pct_low"),
        round_half_even(F.try_divide(F.col("n_high").cast("double"), total) * F.lit(100.0), 2).alias("pct_high"),
    ).orderBy("level_order")


def class_ranges(long: DataFrame) -> DataFrame:
    """Per (column_name, label): non-null count, sample sd, min and max of ``value``."""
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "label").agg(
        F.count("value").alias("m"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    )


def histogram_by_class(df: DataFrame, columns, bins: int = 35, target: str = TARGET) -> DataFrame:
    """Equal-width density histograms over each class's own range; empty bins kept.

    Bin i holds lo + i·w <= x < lo + (i+1)·w and the last bin also holds hi.
    The bin index from floor((x − lo)/w) is corrected against those edges,
    so a value on an edge lands where the definition says.
    """
    long = _long(_labelled(df, target), columns, ids=("label",))
    stats = class_ranges(long).select(
        "column_name", "label", "m",
        F.when(F.col("hi") == F.col("lo"), F.col("lo") - F.lit(0.5)).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi") + F.lit(0.5)).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # stats has one row per (column, class): a proven-small side.
    joined = long.where(F.col("value").isNotNull()).join(F.broadcast(stats), ["column_name", "label"])
    raw = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    joined = joined.withColumn("_i", idx)
    edge_lo = F.col("lo") + F.col("_i") * F.col("w")
    edge_hi = F.col("lo") + (F.col("_i") + F.lit(1)) * F.col("w")
    joined = joined.withColumn(
        "_i",
        F.when((F.col("value") < edge_lo) & (F.col("_i") > 0), F.col("_i") - 1)
        .when((F.col("value") >= edge_hi) & (F.col("_i") < bins - 1), F.col("_i") + 1)
        .otherwise(F.col("_i")),
    )
    counts = joined.groupBy("column_name", "label", F.col("_i").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column_name", "label", "bin"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long")
    )
    return out.select(
        "column_name", "label", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + F.lit(1)) * F.col("w")).alias("bin_hi"),
        "count",
        (F.col("count") / (F.col("m") * F.col("w"))).alias("density"),
    )


def kde_by_class(df: DataFrame, columns, points: int = 1000, bins_per_bandwidth: int = 40,
                 target: str = TARGET) -> DataFrame:
    """Gaussian kernel density per (column, class) on an evenly spaced grid.

    Bandwidth h = s·m^(−1/5) (Scott's rule), grid from lo − range/2 to
    hi + range/2. Values are first reduced to weighted centroids of bins
    of width h / ``bins_per_bandwidth`` (so a bin never spans more than a
    small fraction of the kernel), which bounds the work by the number of
    occupied bins instead of the number of rows. A bin that holds one
    distinct value is exact.
    """
    long = _long(_labelled(df, target), columns, ids=("label",)).where(F.col("value").isNotNull())
    stats = class_ranges(long).withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("start", F.col("lo") - (F.col("hi") - F.col("lo")) / F.lit(2.0)).withColumn(
        "stop", F.col("hi") + (F.col("hi") - F.col("lo")) / F.lit(2.0)
    )
    binned = (
        long.join(F.broadcast(stats.select("column_name", "label", "lo", "h")), ["column_name", "label"])
        .withColumn("_bin", F.when(F.col("h") > 0, F.floor((F.col("value") - F.col("lo")) / (F.col("h") / F.lit(float(bins_per_bandwidth))))).otherwise(F.lit(0)))
        .groupBy("column_name", "label", "_bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("c"))
    )
    step = (F.col("stop") - F.col("start")) / F.lit(float(points - 1))
    grid = stats.select(
        "column_name", "label", "m", "h", "start", "stop",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn(
        "x", F.when(F.col("point") == points - 1, F.col("stop")).otherwise(F.col("start") + F.col("point") * step)
    )
    z = (F.col("x") - F.col("c")) / F.col("h")
    kernel = F.col("n") * F.exp(F.lit(-0.5) * z * z)
    # The grid is (columns x classes x points) rows, a fixed size: broadcast it so the
    # kernel sums run where the bins are instead of in one task per (column, class).
    dens = (
        binned.join(F.broadcast(grid), ["column_name", "label"])
        .groupBy("column_name", "label", "point", "x", "m", "h")
        .agg(F.sum(kernel).alias("_k"))
    )
    norm = F.lit(1.0 / (2.0 * 3.141592653589793) ** 0.5)
    return dens.select(
        "column_name", "label", "point", "x",
        F.when(F.col("h") > 0, F.col("_k") * norm / (F.col("m") * F.col("h"))).alias("density"),
    )
