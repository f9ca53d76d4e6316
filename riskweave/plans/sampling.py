"""Splitting, sampling and synthesis jobs over the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling, synth
from ..schema import KEY, PATIENT_COLUMNS, TARGET
from ..sources.tables import read_cohort, read_customer_keys

SEED = 42


def stratified_split(spark: SparkSession, root: str, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    """One row per patient: label and split, 80/20 with exact per-class quotas."""
    cohort = read_cohort(spark, root).select(KEY, TARGET)
    return sampling.stratified_split(cohort, seed, test_share).select(KEY, F.col(TARGET).alias("label"), "split")


def split_balance(split: DataFrame) -> DataFrame:
    """Rows and positive rate per split."""
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("label").cast("double")).alias("positive_rate"))


def stratified_folds(spark: SparkSession, root: str, seed: int = SEED, k: int = 5) -> DataFrame:
    cohort = read_cohort(spark, root).select(KEY, TARGET)
    return sampling.stratified_folds(cohort, k, seed).select(KEY, F.col(TARGET).alias("label"), "fold")


def sample_patients(spark: SparkSession, root: str, n: int = 2000, seed: int = SEED) -> DataFrame:
    return sampling.sample_n(read_cohort(spark, root), n, seed).select(*PATIENT_COLUMNS)


def synthesize_cohort(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A synthetic cohort keyed by the customer table's keys."""
    return synth.synthesize_cohort(read_customer_keys(spark, root), seed)


def label_by_quantile(spark: SparkSession, root: str) -> DataFrame:
    return synth.label_by_quantile(read_cohort(spark, root))


def inject_missing(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return synth.inject_missing(read_cohort(spark, root), seed).select(*PATIENT_COLUMNS)


def inject_outliers(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return synth.inject_outliers(read_cohort(spark, root), seed).select(*PATIENT_COLUMNS)


# ================================================================ the same results in DuckDB SQL

LABEL_BY_QUANTILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM patients),
s AS (
  SELECT patient_id,
         -5 + 0.6 * (hba1c - 6.5) + 0.02 * (fasting_glucose - 100) + 0.03 * (systolic_bp - 120) + 0.08 * (bmi - 25)
         + 1.2 * creatinine + 2 * genetic_risk_score + 0.5 * hypertension_flag + 0.8 * diabetes_flag
         + 0.6 * ckd_flag + 0.3 * family_history_flag - 0.02 * medication_adherence_pct - 0.2 * diet_score
         + 0.4 * CASE physical_activity_level WHEN 'sedentary' THEN 0.9 WHEN 'low' THEN 0.4
                     WHEN 'moderate' THEN -0.2 WHEN 'high' THEN -0.7 END AS risk_score
  FROM p),
q AS (SELECT patient_id, risk_score, 1 / (1 + exp(-risk_score)) AS probability FROM s WHERE risk_score IS NOT NULL)
SELECT patient_id, risk_score, probability,
       (CASE WHEN probability >= (SELECT quantile_cont(probability, 0.7) FROM q) THEN 1 ELSE 0 END)::INTEGER AS label
FROM q
"""
