"""Derived clinical features, as column expressions (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# BMI band edges: left-closed bins [0, 18.5), [18.5, 25), [25, 30), [30, inf).
BMI_BANDS = (("underweight", 18.5), ("normal", 25.0), ("overweight", 30.0))
BMI_TOP_BAND = "obese"

# Metabolic syndrome proxy: at least 3 of these hold.
METABOLIC_CRITERIA_MIN = 3


def bmi_category(bmi: str = "bmi") -> Column:
    x = F.col(bmi)
    expr = F.when(x.isNull() | (x < F.lit(0.0)), F.lit(None).cast("string"))
    for name, upper in BMI_BANDS:
        expr = expr.when(x < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(BMI_TOP_BAND))


def flag_count(*flags: str) -> Column:
    """Sum of 0/1 flags, a NULL flag counting 0."""
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(F.col(f), F.lit(0))
    return total.cast("int")


def discounted_value(value: str, risk: str) -> Column:
    """value × (1 − risk); NULL when either is NULL."""
    return F.col(value) * (F.lit(1.0) - F.col(risk))


def at_least_k(conditions: list[Column], k: int) -> Column:
    """1 when at least k conditions hold; a NULL condition counts as false."""
    total = F.lit(0)
    for cond in conditions:
        total = total + F.when(cond, F.lit(1)).otherwise(F.lit(0))
    return (total >= F.lit(k)).cast("int")


def metabolic_syndrome_proxy() -> Column:
    return at_least_k(
        [
            F.col("bmi") >= F.lit(30.0),
            F.col("fasting_glucose") >= F.lit(100.0),
            F.col("systolic_bp") >= F.lit(130.0),
            F.col("cholesterol_ldl") >= F.lit(130.0),
            F.col("cholesterol_hdl") < F.lit(40.0),
        ],
        METABOLIC_CRITERIA_MIN,
    )


DERIVED_COLUMNS = ("bmi_category", "comorbidity_count", "risk_adjusted_adherence", "metabolic_syndrome_proxy")


def engineer_features(df: DataFrame) -> DataFrame:
    """Append BMI band, comorbidity count, risk-adjusted adherence and metabolic syndrome proxy."""
    return df.withColumns(
        {
            "bmi_category": bmi_category("bmi"),
            "comorbidity_count": flag_count("hypertension_flag", "diabetes_flag", "ckd_flag"),
            "risk_adjusted_adherence": discounted_value("medication_adherence_pct", "genetic_risk_score"),
            "metabolic_syndrome_proxy": metabolic_syndrome_proxy(),
        }
    )
