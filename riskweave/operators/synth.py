"""Synthetic cohorts and damage injection, every value a function of (seed, column, key).

Columns follow the cohort's clipped distributions; the outcome is the top
share of a weighted risk score; missing cells and extreme values are then
planted. Because each draw is keyed, the same seed gives the same rows
under any partitioning, and the work is a projection plus two global
statistics (one exact quantile, one bucketed rank).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import (
    keyed_bernoulli, keyed_beta_order, keyed_choice, keyed_exponential, keyed_normal, keyed_uniform,
)
from ..functions.numeric import round_half_even, sigmoid
from ..functions.quantiles import exact_quantiles
from ..functions.ranking import bucketed_row_number
from ..schema import KEY, PATIENT_COLUMNS, TARGET

# Per-cell missing rates planted in a synthetic cohort.
MISSING_RATES = {
    "hba1c": 0.06, "fasting_glucose": 0.05, "creatinine": 0.07, "diet_score": 0.06, "medication_adherence_pct": 0.05,
}
# Extreme values planted on disjoint row sets of size max(1, floor(n/100)): column -> (low, high).
OUTLIER_RANGES = {"hba1c": (14.5, 18.0), "fasting_glucose": (401.0, 520.0), "systolic_bp": (201.0, 240.0)}
OUTLIER_SHARE = 0.01
# Activity effect on the risk score, sedentary to high.
ACTIVITY_EFFECT = {"sedentary": 0.9, "low": 0.4, "moderate": -0.2, "high": -0.7}
# Share of the cohort labelled high risk.
POSITIVE_SHARE = 0.30


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def risk_score(noise: Column | None = None) -> Column:
    """Weighted clinical risk score (log-odds) over the patient columns."""
    activity = F.col("physical_activity_level")
    a = F.lit(None).cast("double")
    for level, effect in ACTIVITY_EFFECT.items():
        a = F.when(activity == F.lit(level), F.lit(effect)).otherwise(a)
    s = (
        F.lit(-5.0)
        + F.lit(0.6) * (F.col("hba1c") - F.lit(6.5))
        + F.lit(0.02) * (F.col("fasting_glucose") - F.lit(100.0))
        + F.lit(0.03) * (F.col("systolic_bp") - F.lit(120.0))
        + F.lit(0.08) * (F.col("bmi") - F.lit(25.0))
        + F.lit(1.2) * F.col("creatinine")
        + F.lit(2.0) * F.col("genetic_risk_score")
        + F.lit(0.5) * F.col("hypertension_flag")
        + F.lit(0.8) * F.col("diabetes_flag")
        + F.lit(0.6) * F.col("ckd_flag")
        + F.lit(0.3) * F.col("family_history_flag")
        - F.lit(0.02) * F.col("medication_adherence_pct")
        - F.lit(0.2) * F.col("diet_score")
        + F.lit(0.4) * a
    )
    return s if noise is None else s + noise


RISK_TERMS = (
    "hba1c", "fasting_glucose", "systolic_bp", "bmi", "creatinine", "genetic_risk_score", "hypertension_flag",
    "diabetes_flag", "ckd_flag", "family_history_flag", "medication_adherence_pct", "diet_score",
    "physical_activity_level",
)


def label_by_quantile(df: DataFrame, share: float = POSITIVE_SHARE, key: str = KEY) -> DataFrame:
    """(key, risk_score, probability, label): label 1 when probability ≥ its (1 − share) quantile.

    Rows with a NULL term (or an activity level outside the known four) are left out.
    """
    complete = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in RISK_TERMS)))
    scored = complete.select(key, risk_score().alias("risk_score")).where(F.col("risk_score").isNotNull())
    scored = scored.withColumn("probability", sigmoid("risk_score"))
    q = 1.0 - share
    threshold = exact_quantiles(scored, ["probability"], [q])[("probability", q)]
    if threshold is None:
        return scored.withColumn("label", F.lit(None).cast("int"))
    return scored.withColumn("label", (F.col("probability") >= F.lit(threshold)).cast("int"))


def synthesize_cohort(keys: DataFrame, seed: int = 42, key_col: str = "c_custkey") -> DataFrame:
    """One synthetic patient per key: patient_id 'P' + (key + 1) padded to 5 digits, the 23 patient columns."""
    k = key_col

    def u(salt):
        return keyed_uniform(seed, salt, k)

    def n(salt):
        return keyed_normal(seed, salt, k)

    base = keys.select(
        F.col(k),
        F.format_string("P%05d", F.col(k) + F.lit(1)).alias(KEY),
        clip(F.lit(55.0) + F.lit(15.0) * n("age"), 18, 85).cast("int").alias("age"),
        F.when(u("sex") < F.lit(0.48), F.lit("M")).otherwise(F.lit("F")).alias("sex"),
        clip(F.exp(F.lit(math.log(27.0)) + F.lit(0.2) * n("bmi")), 16, 45).alias("bmi"),
        keyed_choice(seed, "smoking_status", ["never", "former", "current"], [0.5, 0.3, 0.2], k).alias("smoking_status"),
        keyed_choice(seed, "alcohol_use", ["none", "moderate", "heavy"], [0.45, 0.40, 0.15], k).alias("alcohol_use"),
        clip(keyed_exponential(seed, "years_since_diagnosis", 8.0, k), 0, 30).alias("years_since_diagnosis"),
        keyed_bernoulli(seed, "hypertension_flag", 0.40, k).alias("hypertension_flag"),
        keyed_bernoulli(seed, "diabetes_flag", 0.35, k).alias("diabetes_flag"),
        keyed_bernoulli(seed, "ckd_flag", 0.15, k).alias("ckd_flag"),
        keyed_bernoulli(seed, "family_history_flag", 0.45, k).alias("family_history_flag"),
        keyed_choice(seed, "physical_activity_level", ["sedentary", "low", "moderate", "high"],
                     [0.30, 0.35, 0.25, 0.10], k).alias("physical_activity_level"),
        clip(F.lit(5.5) + F.lit(2.0) * n("diet_score"), 0, 10).alias("diet_score"),
        round_half_even(clip(F.lit(100.0) * keyed_beta_order(seed, "medication_adherence_pct", 5, 2, k), 0, 100), 1)
        .alias("medication_adherence_pct"),
        round_half_even(clip(keyed_beta_order(seed, "genetic_risk_score", 2, 5, k), 0, 1), 4).alias("genetic_risk_score"),
        n("hba1c").alias("_z_hba1c"), n("fasting_glucose").alias("_z_glucose"), n("systolic_bp").alias("_z_sys"),
        n("diastolic_bp").alias("_z_dia"), n("cholesterol_ldl").alias("_z_ldl"), n("cholesterol_hdl").alias("_z_hdl"),
        keyed_exponential(seed, "creatinine", 0.3, k).alias("_e_creat"),
        n("outcome_noise").alias("_z_noise"),
    )
    labs = base.withColumns({
        "hba1c": clip(F.lit(5.0) + F.lit(2.5) * F.col("diabetes_flag") + F.lit(1.2) * F.col("_z_hba1c"), 4, 14),
        "fasting_glucose": clip(F.lit(90.0) + F.lit(70.0) * F.col("diabetes_flag") + F.lit(30.0) * F.col("_z_glucose"), 70, 400),
        "systolic_bp": clip(F.lit(115.0) + F.lit(25.0) * F.col("hypertension_flag") + F.lit(15.0) * F.col("_z_sys"), 90, 200),
        "diastolic_bp": clip(F.lit(75.0) + F.lit(10.0) * F.col("hypertension_flag") + F.lit(10.0) * F.col("_z_dia"), 60, 130),
        "cholesterol_ldl": clip(F.lit(120.0) + F.lit(35.0) * F.col("_z_ldl"), 50, 250),
        "cholesterol_hdl": clip(F.lit(50.0) + F.lit(15.0) * F.col("_z_hdl"), 20, 100),
        "creatinine": clip(F.lit(0.9) + F.lit(2.0) * F.col("ckd_flag") + F.col("_e_creat"), 0.4, 10),
    })
    scored = labs.withColumn("_score", risk_score(F.lit(0.5) * F.col("_z_noise")))
    scored = scored.withColumn("_p", sigmoid("_score"))
    q = 1.0 - POSITIVE_SHARE
    threshold = exact_quantiles(scored, ["_p"], [q])[("_p", q)]
    labelled = scored.withColumn(TARGET, (F.col("_p") >= F.lit(threshold if threshold is not None else 2.0)).cast("int"))
    digits = {"bmi": 2, "years_since_diagnosis": 1, "hba1c": 2, "fasting_glucose": 1, "systolic_bp": 1,
              "diastolic_bp": 1, "cholesterol_ldl": 1, "cholesterol_hdl": 1, "creatinine": 3, "diet_score": 2}
    rounded = labelled.withColumns({c: round_half_even(c, d) for c, d in digits.items()})
    with_nulls = inject_missing(rounded, seed, key=k)
    return inject_outliers(with_nulls, seed, key=k).select(*PATIENT_COLUMNS)


def inject_missing(df: DataFrame, seed: int = 42, rates: dict | None = None, key: str = KEY) -> DataFrame:
    """Each listed cell becomes NULL with its rate, decided by a keyed draw of (seed, column, key)."""
    rates = MISSING_RATES if rates is None else rates
    return df.withColumns({
        c: F.when(keyed_uniform(seed, f"missing:{c}", key) < F.lit(r), F.lit(None).cast(df.schema[c].dataType))
        .otherwise(F.col(c))
        for c, r in rates.items()
    })


def inject_outliers(df: DataFrame, seed: int = 42, ranges: dict | None = None, share: float = OUTLIER_SHARE,
                    key: str = KEY) -> DataFrame:
    """Exactly m = max(1, floor(share·n)) rows per column get a uniform extreme value, on disjoint row sets.

    Rows are ordered by a keyed draw; ranks [0, m) take the first column's
    range, [m, 2m) the second and so on. The rank is a bucketed global rank.
    """
    ranges = OUTLIER_RANGES if ranges is None else ranges
    n = df.count()
    m = max(1, int(math.floor(n * share + 1e-9)))
    drawn = df.withColumn("_u", keyed_uniform(seed, "outlier:rows", key))
    ranked = bucketed_row_number(drawn, [], ["_u", key], out="_rank", uniform=True)
    out = ranked
    for i, (c, (lo, hi)) in enumerate(ranges.items()):
        value = F.lit(lo) + F.lit(hi - lo) * keyed_uniform(seed, f"outlier:{c}", key)
        hit = (F.col("_rank") >= F.lit(i * m)) & (F.col("_rank") < F.lit((i + 1) * m))
        out = out.withColumn(c, F.when(hit, value.cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return out.drop("_u", "_rank")
