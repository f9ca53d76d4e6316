"""Histograms, density curves, approximate fences and injected gaps against plain numpy over the same patients."""

import os

import numpy as np
import pandas as pd
import pytest

from riskweave.operators import cleaning
from riskweave.operators.synth import MISSING_RATES
from riskweave.plans import cohort, sampling
from riskweave.schema import ROLES


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def patients(root):
    return pd.read_parquet(f"{root}/patients.parquet").drop_duplicates("patient_id")


def values_by_class(patients):
    for column in ROLES.key_labs:
        for label, part in patients.groupby("high_risk_complication"):
            yield column, label, part[column].dropna().to_numpy(float)


def test_histograms(spark, root, patients):
    found = cohort.histogram_by_class(spark, root).toPandas().sort_values("bin").groupby(["column_name", "label"])
    assert len(found) == 2 * len(ROLES.key_labs)
    for column, label, values in values_by_class(patients):
        rows = found.get_group((column, label))
        width = (values.max() - values.min()) / 35
        assert np.allclose(rows["bin_lo"], values.min() + width * np.arange(35)) and rows["count"].sum() == len(values)
        # A value on an edge may round to either side, so counts are compared up to each edge.
        upto = np.cumsum(rows["count"].to_numpy())
        edge = rows["bin_hi"].to_numpy()
        slack = 1e-9 * np.abs(edge)
        assert all((values < e - s).sum() <= n <= (values <= e + s).sum() for e, s, n in zip(edge, slack, upto))
        assert np.allclose(rows["density"], rows["count"] / (len(values) * width))


def test_density_curves(spark, root, patients):
    found = cohort.kde_by_class(spark, root).toPandas().sort_values("point").groupby(["column_name", "label"])
    for column, label, values in values_by_class(patients):
        rows = found.get_group((column, label))
        spread = values.max() - values.min()
        x = np.linspace(values.min() - spread / 2, values.max() + spread / 2, 1000)
        h = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-(((x[:, None] - values) / h) ** 2) / 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        assert np.allclose(rows["x"], x)
        assert (np.abs(rows["density"].to_numpy() - exact) <= 0.01 * exact + 0.001 * exact.max()).all()


def test_approximate_fences(spark, root, patients):
    for r in cohort.winsorize_fences_approx(spark, root).collect():
        values = patients[r.column_name].astype(float)
        values = np.sort(values.fillna(values.median()))
        for quartile, share in ((r.q1, 0.25), (r.q3, 0.75)):
            low, high = np.searchsorted(values, quartile, "left"), np.searchsorted(values, quartile, "right")
            assert low - 1 <= (share + 0.001) * len(values) and high + 1 >= (share - 0.001) * len(values) and high > low
        spread = 1.5 * (r.q3 - r.q1)
        assert (r.lower, r.upper) == pytest.approx((r.q1 - spread, r.q3 + spread))
        assert (r.n_below, r.n_above) == ((values < r.lower).sum(), (values > r.upper).sum())


def test_stored_sketches_give_fences_over_all_batches(spark, root, patients, scratch_dir):
    table = spark.read.parquet(f"{root}/patients.parquet").dropDuplicates(["patient_id"])
    for batch in (0, 1, 2, 2):  # the last one is delivered again
        part = table.where(f"pmod(hash(patient_id), 3) = {batch}").selectExpr("*", "CAST(NULL AS double) AS unknown")
        cleaning.quantile_sketches(part, [*ROLES.capped, "unknown"], str(batch)).write.mode("append").parquet(f"{scratch_dir}/sketches")
    found = cleaning.sketch_fences(spark.read.parquet(f"{scratch_dir}/sketches")).collect()
    assert {r.column_name for r in found} == set(ROLES.capped)
    for r in found:
        values = np.sort(patients[r.column_name].dropna().to_numpy(float))
        assert r.n_values == len(values)
        for quartile, share in ((r.q1, 0.25), (r.q3, 0.75)):
            low, high = np.searchsorted(values, quartile, "left"), np.searchsorted(values, quartile, "right")
            assert low <= (share + 0.005) * len(values) and high >= (share - 0.005) * len(values) and high > low
        spread = 1.5 * (r.q3 - r.q1)
        assert (r.lower, r.upper) == pytest.approx((r.q1 - spread, r.q3 + spread))


def test_injected_gaps_meet_their_rates(spark, root, patients):
    before = patients.set_index("patient_id")
    after = sampling.inject_missing(spark, root).toPandas().set_index("patient_id").loc[before.index]
    for column in before:
        known = before[column].notna()
        kept = after[column].notna()
        assert not (kept & ~known).any() and (after[column][kept] == before[column][kept]).all()
        rate = MISSING_RATES.get(column, 0.0)
        assert abs((known & ~kept).sum() / known.sum() - rate) <= 4 * np.sqrt(rate * (1 - rate) / known.sum())


def test_split_balance(spark, root, patients):
    rows = {r.split: r for r in sampling.split_balance(sampling.stratified_split(spark, root)).collect()}
    assert sum(r.n_rows for r in rows.values()) == len(patients) and rows["test"].n_rows == -(-len(patients) // 5)
    assert rows["test"].positive_rate == pytest.approx(rows["train"].positive_rate, abs=0.002)
