"""Core helpers against brute force: exact quantiles, bucketed ranks and running sums, rounding, draws."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.functions.draws import keyed_uniform
from riskweave.functions.numeric import pearson, round_half_even
from riskweave.functions.quantiles import PARTIAL_SKETCHES, column_sketches, exact_quantiles
from riskweave.functions.ranking import bucketed_row_number, bucketed_running_sum


def test_exact_quantiles_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])
    assert q[("x", 0.5)] == 2.5
    assert q[("x", 0.25)] == 1.75 and q[("x", 0.75)] == 4.75


@pytest.mark.parametrize("max_rows", [3, 2_000_000])
def test_exact_quantiles_match_numpy_with_ties_and_narrowing(spark, max_rows):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 40, 3000).astype(float), rng.normal(0, 1, 500)])
    pdf = pd.DataFrame({"x": values, "y": rng.integers(0, 3, len(values)).astype(float)})
    df = spark.createDataFrame(pdf).repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.7, 0.75, 0.99, 1.0]
    q = exact_quantiles(df, ["x", "y"], probs, accuracy=100, max_bracket_rows=max_rows)
    for c in ("x", "y"):
        for p in probs:
            assert q[(c, p)] == pytest.approx(np.quantile(pdf[c], p), rel=1e-12, abs=1e-12)


def test_sketches_of_different_columns_do_not_meet_in_one_task(spark):
    rows = spark.range(0, 5000, 1, 200).select(F.col("id").alias("x"), (-F.col("id")).alias("y"), F.lit(None).cast("double").alias("z"))
    sketches = column_sketches(rows, rows.columns, [0.5])
    plan = sketches._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and f"Coalesce {PARTIAL_SKETCHES}" in plan
    found = {r["place"]: tuple(r)[1:] for r in sketches.collect()}
    assert found == {0: (5000, 0, 4999, [2499]), 1: (5000, -4999, 0, [-2500]), 2: (0, None, None, None)}


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5]) == {("x", 0.5): None}


def test_bucketed_row_number_matches_sort(spark):
    rows = [(i % 3, float((i * 7919) % 1000) / 1000.0, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, u double, k int").repartition(7)
    out = bucketed_row_number(df, ["g"], ["u", "k"], uniform=True, rows_per_bucket=50).toPandas()
    for g, part in out.groupby("g"):
        expect = part.sort_values(["u", "k"]).reset_index(drop=True)
        assert list(expect["rank"]) == list(range(len(part)))


def test_bucketed_running_sum_matches_cumsum_descending(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"m": rng.integers(0, 2, 800), "s": rng.permutation(800) / 7.0, "v": rng.integers(0, 5, 800)})
    df = spark.createDataFrame(pdf).repartition(4)
    out = bucketed_running_sum(df, ["m"], "s", ["v"], descending=True, with_index="idx", rows_per_bucket=37).toPandas()
    for m, part in out.groupby("m"):
        part = part.sort_values("s", ascending=False)
        assert list(part["cum_v"]) == list(part["v"].cumsum())
        assert list(part["idx"]) == list(range(len(part)))


def test_round_half_even_follows_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (3.5,), (-2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in (1.015, 2.5, 3.5, -2.5, 0.125)]


def test_pearson_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (None, 9.0)], "x double, y double")
    assert df.select(pearson("x", "y")).first()[0] == pytest.approx(0.5)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert const.select(pearson("x", "y")).first()[0] is None


def test_keyed_uniform_ignores_partitioning(spark):
    df = spark.range(500).withColumn("k", F.col("id").cast("string"))
    a = {r.k: r.u for r in df.select("k", keyed_uniform(1, "t", "k").alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(9).select("k", keyed_uniform(1, "t", "k").alias("u")).collect()}
    assert a == b and all(0 < v < 1 for v in a.values())


def test_correlations_with_many_missing_patterns_and_large_means(spark):
    from riskweave.operators import profiling

    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 14)) + rng.normal(size=(3000, 1))
    x = x * 1e-3 + 1e6  # a mean that dwarfs the spread
    x[rng.random(x.shape) < 0.4] = np.nan  # thousands of patterns
    names = [f"c{i}" for i in range(14)]
    frame = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in x], ", ".join(f"{n} double" for n in names))
    got = {(r["column_a"], r["column_b"]): r for r in profiling.correlation_matrix(frame, names).collect()}
    assert len(got) == 14 * 14
    for i in range(14):
        for j in range(14):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            r = got[names[i], names[j]]
            assert r["n_pairs"] == both.sum()
            assert abs(r["corr"] - np.corrcoef(x[both, i], x[both, j])[0, 1]) < 1e-6
    assert {r["n_pairs"] for r in profiling.correlation_matrix(frame.limit(0), names).collect()} == {0}
