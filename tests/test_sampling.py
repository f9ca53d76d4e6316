"""Splits, folds, samples, weights and synthetic cohorts: exact sizes and partition independence."""

import os

import pytest
from pyspark.sql import functions as F

from riskweave.operators import sampling, synth
from riskweave.plans import sampling as plans


def _cohort(spark, n_neg=4200, n_pos=1800):
    rows = [(f"P{i:05d}", 0) for i in range(n_neg)] + [(f"P{n_neg + i:05d}", 1) for i in range(n_pos)]
    return spark.createDataFrame(rows, "patient_id string, high_risk_complication int")


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 4200, 1: 1800}, 1200) == {0: 840, 1: 360}
    assert sampling.largest_remainder_quotas({0: 2, 1: 1}, 1) == {0: 1, 1: 0}
    assert sum(sampling.largest_remainder_quotas({0: 7, 1: 5, 2: 3}, 4).values()) == 4


def test_stratified_split_exact_and_partition_free(spark):
    df = _cohort(spark)
    a = sampling.stratified_split(df, seed=5)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("high_risk_complication", "split").count().collect()}
    assert counts == {(0, "test"): 840, (0, "train"): 3360, (1, "test"): 360, (1, "train"): 1440}
    b = sampling.stratified_split(df.repartition(11), seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sampling.stratified_split(df, seed=6)
    assert sorted(a.collect()) != sorted(c.collect())


def test_stratified_split_odd_sizes(spark):
    df = _cohort(spark, 7, 4)
    out = sampling.stratified_split(df, seed=1)
    assert out.where("split = 'test'").count() == 3


def test_folds_balanced(spark):
    df = _cohort(spark, 1003, 497)
    out = sampling.stratified_folds(df, k=5, seed=2)
    for label in (0, 1):
        sizes = [r[1] for r in out.where(F.col("high_risk_complication") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_sample_exact_and_deterministic(spark):
    df = _cohort(spark, 300, 100)
    a = sampling.sample_n(df, 50, seed=3)
    b = sampling.sample_n(df.repartition(6), 50, seed=3)
    assert a.count() == 50 and sorted(a.collect()) == sorted(b.collect())
    assert sampling.sample_n(df, 10_000, seed=3).count() == 400


def test_weights(spark):
    df = _cohort(spark)
    w = {r.label: r.weight for r in sampling.balanced_weights(df).collect()}
    assert w[0] == pytest.approx(0.7142857) and w[1] == pytest.approx(1.6666667)
    assert sampling.positive_weight(df).first()["positive_weight"] == pytest.approx(2.3333333)


def test_inject_outliers_exact_disjoint(spark, data_dir):
    cohort = plans.read_cohort(spark, os.path.join(data_dir, "sf0.001"))
    n = cohort.count()
    out = synth.inject_outliers(cohort, seed=9)
    m = max(1, n // 100)
    joined = out.alias("o").join(cohort.alias("c"), "patient_id")
    changed = {c: joined.where(~F.col(f"o.{c}").eqNullSafe(F.col(f"c.{c}"))).select("patient_id") for c in ("hba1c", "fasting_glucose", "systolic_bp")}
    ids = [set(r[0] for r in d.collect()) for d in changed.values()]
    assert all(len(s) <= m for s in ids)
    assert out.where("hba1c >= 14.5").count() >= m
    assert not (ids[0] & ids[1]) and not (ids[1] & ids[2]) and not (ids[0] & ids[2])


def test_synthetic_cohort_is_keyed(spark):
    keys = spark.range(0, 400).withColumnRenamed("id", "c_custkey")
    a = synth.synthesize_cohort(keys, seed=4)
    b = synth.synthesize_cohort(keys.repartition(5), seed=4)
    assert sorted(a.collect()) == sorted(b.collect())
    row = a.where("patient_id = 'P00001'").first()
    assert row is not None and 18 <= row.age <= 85
    assert a.where("hba1c > 14").count() == 4
