"""Cohort jobs: ingest, profile, clean, derive and encode the patient table.

Each query function takes ``(spark, root)`` where ``root`` is the folder
holding the tables, and returns a DataFrame. ``*_SQL`` constants state
the same results in DuckDB SQL over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..operators import cleaning, encoding, features, profiling
from ..operators.cleaning import CleaningModel
from ..operators.encoding import EncoderModel
from ..schema import FORM_CATEGORIES, FORM_RANGES, KEY, PATIENT_COLUMNS, ROLES, TARGET
from ..session import materialize
from ..sources.tables import distinct_patients, read_cohort, read_patients


# ---------------------------------------------------------------- building blocks

def fit_and_prepare(spark: SparkSession, root: str) -> tuple[DataFrame, CleaningModel]:
    """Distinct cohort → fitted fills and fences → cleaned rows with the four derived features."""
    cohort = materialize(read_cohort(spark, root))
    model = cleaning.fit_cleaning(cohort)
    prepared = features.engineer_features(model.transform(cohort))
    return prepared.select(*PATIENT_COLUMNS, *features.DERIVED_COLUMNS), model


def prepared_cohort(spark: SparkSession, root: str) -> DataFrame:
    return fit_and_prepare(spark, root)[0]


def encoded_cohort(spark: SparkSession, root: str, keep=(KEY, TARGET)) -> tuple[DataFrame, EncoderModel]:
    """Prepared cohort encoded to the 33 model features, with the encoder fitted on all its rows."""
    prepared = materialize(prepared_cohort(spark, root))
    enc = encoding.fit_encoder(prepared)
    return enc.transform(prepared, keep=keep), enc


# ---------------------------------------------------------------- ingest and prepare

def ingest_patients(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw cohort, one row per distinct patient_id, non-finite doubles as NULL."""
    return distinct_patients(read_patients(spark, root))


def ingest_report(raw: DataFrame, kept: DataFrame) -> dict:
    """Rows read, rows kept and nulls per column (two aggregate passes)."""
    read = raw.count()
    row = kept.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in kept.columns]).first()
    return {"rows_read": read, "rows_kept": row["__n"], "nulls": {c: row[c] for c in kept.columns}}


def run_ingest_patients(spark: SparkSession, root: str, out_path: str) -> dict:
    """Read with the declared schema (failing on a missing or retyped column), deduplicate, write."""
    raw = read_patients(spark, root)
    kept = distinct_patients(raw)
    kept.write.mode("overwrite").parquet(out_path)
    return ingest_report(raw, spark.read.parquet(out_path))


def prepare_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Filled, capped cohort with bmi_category, comorbidity_count, risk_adjusted_adherence, metabolic_syndrome_proxy."""
    return prepared_cohort(spark, root)


def run_prepare_cohort(spark: SparkSession, root: str, out_path: str, model_path: str | None = None) -> DataFrame:
    """Write the prepared table (overwriting) and the fitted cleaning state; return the cleaning audit."""
    prepared, model = fit_and_prepare(spark, root)
    prepared.write.mode("overwrite").parquet(out_path)
    if model_path:
        model.save(spark, model_path)
    return cleaning.cleaning_audit(read_cohort(spark, root), model)


def risk_by_bmi_and_comorbidity(spark: SparkSession, root: str) -> DataFrame:
    """Complication rate and mean cleaned HbA1c by BMI band and comorbidity count."""
    prepared = prepared_cohort(spark, root)
    return prepared.groupBy("bmi_category", "comorbidity_count").agg(
        F.count(F.lit(1)).alias("n_patients"),
        round_half_even(F.avg(F.col(TARGET).cast("double")), 4).alias("risk_rate"),
        round_half_even(F.avg("hba1c"), 4).alias("mean_hba1c"),
    )


# ---------------------------------------------------------------- cleaning steps

def impute_median(spark: SparkSession, root: str) -> DataFrame:
    cohort = read_cohort(spark, root)
    fills = cleaning.median_fills(cohort, ROLES.median_fill)
    return cohort.select(KEY, *[cleaning.fill_expr(c, fills[c]).alias(c) for c in ROLES.median_fill])


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    cohort = read_cohort(spark, root)
    fills = cleaning.mean_fills(cohort, ROLES.mean_fill)
    return cohort.select(KEY, *[cleaning.fill_expr(c, fills[c]).alias(c) for c in ROLES.mean_fill])


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    cohort = read_cohort(spark, root)
    fills = cleaning.mode_fills(cohort, ROLES.categories)
    return cohort.select(KEY, *[cleaning.fill_expr(c, fills[c]).alias(c) for c in ROLES.categories])


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    cohort = materialize(read_cohort(spark, root))
    model = cleaning.fit_cleaning(cohort)
    return model.cap(model.fill(cohort)).select(KEY, *ROLES.capped)


def winsorize_fences_approx(spark: SparkSession, root: str) -> DataFrame:
    """Fences from sketch quartiles (rank error ≤ 0.0001·n) with exact counts outside them."""
    cohort = read_cohort(spark, root)
    fills = {**cleaning.median_fills(cohort, ROLES.median_fill), **cleaning.mean_fills(cohort, ROLES.mean_fill)}
    filled = cohort.select(*[cleaning.fill_expr(c, fills.get(c)).alias(c) for c in ROLES.capped])
    return cleaning.approx_tukey_fences(filled, ROLES.capped)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    cohort = materialize(read_cohort(spark, root))
    model = cleaning.fit_cleaning(cohort)
    return cleaning.cleaning_audit(cohort, model)


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    """The four derived features on raw (unfilled, uncapped) values."""
    return features.engineer_features(read_cohort(spark, root)).select(KEY, *features.DERIVED_COLUMNS)


# ---------------------------------------------------------------- profiling

def table_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.overview(read_patients(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_numeric(read_cohort(spark, root), ROLES.numeric)


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_categorical(read_cohort(spark, root), ROLES.categories)


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_report(read_cohort(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_distribution(read_cohort(spark, root))


def class_contrast(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_contrast(read_cohort(spark, root), ROLES.clinical)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(read_cohort(spark, root), [*ROLES.clinical, TARGET])


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.target_correlations(read_cohort(spark, root), ROLES.clinical)


def histogram_by_class(spark: SparkSession, root: str) -> DataFrame:
    return profiling.histogram_by_class(read_cohort(spark, root), ROLES.key_labs)


def kde_by_class(spark: SparkSession, root: str) -> DataFrame:
    return profiling.kde_by_class(read_cohort(spark, root), ROLES.key_labs)


def flag_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return profiling.flag_prevalence(read_cohort(spark, root), ROLES.flags)


def crosstab_percent(spark: SparkSession, root: str) -> DataFrame:
    return profiling.crosstab_percent(read_cohort(spark, root), "physical_activity_level", ROLES.activity_levels)


def minmax_normalize(spark: SparkSession, root: str) -> DataFrame:
    return encoding.minmax_normalize(read_cohort(spark, root), ROLES.profile)


# ---------------------------------------------------------------- encoding

def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepared_cohort(spark, root)
    stats = encoding.scale_stats(prepared, ROLES.scaled)
    return prepared.select(KEY, *[encoding.scale_expr(c, *stats[c]).alias(c) for c in ROLES.scaled])


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    prepared = prepared_cohort(spark, root)
    vocab = encoding.vocabularies(prepared, ROLES.one_hot)
    exprs = {}
    for c in ROLES.one_hot:
        exprs.update(encoding.one_hot_exprs(c, vocab[c]))
    return prepared.select(KEY, *[e.alias(n) for n, e in exprs.items()])


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    cohort = read_cohort(spark, root)
    return cohort.select(KEY, encoding.ordinal_expr("physical_activity_level", ROLES.activity_levels).alias("physical_activity_level"))


# ---------------------------------------------------------------- validation

def domain_violations(ranges=FORM_RANGES, categories=FORM_CATEGORIES,
                      binary=(*ROLES.flags,)) -> F.Column:
    """Sorted array of the names of columns whose non-null value breaks its rule."""
    checks = []
    for c, (lo, hi) in ranges.items():
        checks.append(F.when(~F.col(c).between(F.lit(lo), F.lit(hi)), F.lit(c)))
    for c in binary:
        checks.append(F.when(~F.col(c).isin(0, 1), F.lit(c)))
    for c, allowed in categories.items():
        checks.append(F.when(~F.col(c).isin(list(allowed)), F.lit(c)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_patient_domain(spark: SparkSession, root: str) -> DataFrame:
    cohort = read_cohort(spark, root)
    return cohort.select(
        KEY, domain_violations(FORM_RANGES, FORM_CATEGORIES, (*ROLES.flags, TARGET)).alias("violations")
    ).withColumn("n_violations", F.size("violations"))


# ---------------------------------------------------------------- weights

def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.sampling import balanced_weights

    return balanced_weights(read_cohort(spark, root))


def positive_class_weight(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.sampling import positive_weight

    return positive_weight(read_cohort(spark, root))


# ================================================================ the same results in DuckDB SQL

DISTINCT_PATIENTS_SQL = "SELECT DISTINCT * FROM patients"

CLASS_DISTRIBUTION_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL}),
c AS (SELECT high_risk_complication AS label, count(*) AS n_patients FROM p GROUP BY 1)
SELECT label, n_patients,
       round_even(n_patients / (SELECT sum(n_patients) FROM c) * 100.0, 2) AS pct,
       round_even((SELECT max(n_patients) FROM c WHERE label = 0)::DOUBLE
                  / (SELECT max(n_patients) FROM c WHERE label = 1), 2) AS low_to_high
FROM c
"""

_CLIN = list(ROLES.clinical)

CLASS_CONTRAST_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + "), m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, round_even(avg({c}) FILTER (WHERE high_risk_complication = 0), 2) AS mean_low, "
    f"round_even(avg({c}) FILTER (WHERE high_risk_complication = 1), 2) AS mean_high FROM p"
    for c in _CLIN
) + """)
SELECT column_name, mean_low, mean_high, round_even(mean_high - mean_low, 2) AS delta,
       round_even(CASE WHEN mean_low = 0 THEN NULL ELSE round_even(mean_high - mean_low, 2) / mean_low END * 100.0, 1) AS delta_pct
FROM m
"""

_CORR_COLS = [*ROLES.clinical, TARGET]

CORRELATION_MATRIX_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN regr_count({b}, {a}) < 2 OR regr_sxx({b}, {a}) = 0 OR regr_syy({b}, {a}) = 0 THEN NULL "
    f"ELSE regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr, "
    f"regr_count({b}, {a}) AS n_pairs FROM p"
    for a in _CORR_COLS for b in _CORR_COLS
)

TARGET_CORRELATIONS_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + "), c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN regr_sxx(high_risk_complication, {c}) = 0 THEN NULL "
    f"ELSE regr_sxy(high_risk_complication, {c}) / sqrt(regr_sxx(high_risk_complication, {c}) * "
    f"regr_syy(high_risk_complication, {c})) END AS corr FROM p"
    for c in _CLIN
) + """)
SELECT column_name, corr, CASE WHEN corr > 0 THEN 'risk' ELSE 'protective' END AS direction
FROM c ORDER BY corr, column_name
"""

FLAG_PREVALENCE_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, high_risk_complication AS label, round_even(avg({f}) * 100.0, 1) AS pct FROM p GROUP BY 2"
    for f in ROLES.flags
)

CROSSTAB_PERCENT_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL}),
levels(physical_activity_level, level_order) AS (VALUES ('sedentary', 0), ('low', 1), ('moderate', 2), ('high', 3)),
c AS (SELECT physical_activity_level,
             count(*) FILTER (WHERE high_risk_complication = 0) AS n_low,
             count(*) FILTER (WHERE high_risk_complication = 1) AS n_high
      FROM p GROUP BY 1)
SELECT l.physical_activity_level, l.level_order,
       coalesce(c.n_low, 0) AS n_low, coalesce(c.n_high, 0) AS n_high,
       round_even(CASE WHEN coalesce(c.n_low, 0) + coalesce(c.n_high, 0) = 0 THEN NULL
                  ELSE c.n_low::DOUBLE / (c.n_low + c.n_high) END * 100.0, 2) AS pct_low,
       round_even(CASE WHEN coalesce(c.n_low, 0) + coalesce(c.n_high, 0) = 0 THEN NULL
                  ELSE c.n_high::DOUBLE / (c.n_low + c.n_high) END * 100.0, 2) AS pct_high
FROM levels l LEFT JOIN c USING (physical_activity_level)
ORDER BY l.level_order
"""

IMPUTE_MEDIAN_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL})
SELECT patient_id,
       coalesce(hba1c, (SELECT quantile_cont(hba1c, 0.5) FROM p)) AS hba1c,
       coalesce(fasting_glucose, (SELECT quantile_cont(fasting_glucose, 0.5) FROM p)) AS fasting_glucose,
       coalesce(creatinine, (SELECT quantile_cont(creatinine, 0.5) FROM p)) AS creatinine
FROM p
"""

IMPUTE_MEAN_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL})
SELECT patient_id,
       coalesce(diet_score, (SELECT avg(diet_score) FROM p)) AS diet_score,
       coalesce(medication_adherence_pct, (SELECT avg(medication_adherence_pct) FROM p)) AS medication_adherence_pct
FROM p
"""

_MODE_SUBQ = "(SELECT {c} FROM p WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1)"

IMPUTE_MODE_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL})
SELECT patient_id, """ + ",\n       ".join(
    f"coalesce({c}, {_MODE_SUBQ.format(c=c)}) AS {c}" for c in ROLES.categories
) + "\nFROM p"

# Filled cohort (median and mean fills), then Tukey fences on the filled values.
FILLED_COHORT_SQL = f"""
p AS ({DISTINCT_PATIENTS_SQL}),
f AS (
  SELECT * REPLACE (
    coalesce(hba1c, (SELECT quantile_cont(hba1c, 0.5) FROM p)) AS hba1c,
    coalesce(fasting_glucose, (SELECT quantile_cont(fasting_glucose, 0.5) FROM p)) AS fasting_glucose,
    coalesce(creatinine, (SELECT quantile_cont(creatinine, 0.5) FROM p)) AS creatinine,
    coalesce(diet_score, (SELECT avg(diet_score) FROM p)) AS diet_score,
    coalesce(medication_adherence_pct, (SELECT avg(medication_adherence_pct) FROM p)) AS medication_adherence_pct,
    coalesce(sex, {_MODE_SUBQ.format(c='sex')}) AS sex,
    coalesce(smoking_status, {_MODE_SUBQ.format(c='smoking_status')}) AS smoking_status,
    coalesce(alcohol_use, {_MODE_SUBQ.format(c='alcohol_use')}) AS alcohol_use,
    coalesce(physical_activity_level, {_MODE_SUBQ.format(c='physical_activity_level')}) AS physical_activity_level
  ) FROM p
),
q AS (SELECT """ + ",\n  ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in ROLES.capped
) + "\n  FROM f),\nfe AS (SELECT " + ",\n  ".join(
    f"{c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS {c}_lo, {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS {c}_hi" for c in ROLES.capped
) + "\n  FROM q)"

_CAP = "CASE WHEN {c} < (SELECT {c}_lo FROM fe) THEN (SELECT {c}_lo FROM fe) WHEN {c} > (SELECT {c}_hi FROM fe) THEN (SELECT {c}_hi FROM fe) ELSE {c} END"

CAPPED_COHORT_SQL = FILLED_COHORT_SQL + ",\nc AS (SELECT * REPLACE (" + ",\n  ".join(
    _CAP.format(c=c) + f" AS {c}" for c in ROLES.capped
) + ") FROM f)"

WINSORIZE_SQL = "WITH " + CAPPED_COHORT_SQL + "\nSELECT patient_id, " + ", ".join(ROLES.capped) + " FROM c"

CLEANING_AUDIT_SQL = "WITH " + FILLED_COHORT_SQL + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'fill' AS step, (SELECT count(*) FROM p WHERE {c} IS NULL) AS n_affected, "
     f"(SELECT quantile_cont({c}, 0.5) FROM p) AS fill_value, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper"
     for c in ROLES.median_fill]
    + [f"SELECT '{c}', 'fill', (SELECT count(*) FROM p WHERE {c} IS NULL), (SELECT avg({c}) FROM p), NULL, NULL"
       for c in ROLES.mean_fill]
    + [f"SELECT '{c}', 'cap', (SELECT count(*) FROM f WHERE {c} < (SELECT {c}_lo FROM fe) OR {c} > (SELECT {c}_hi FROM fe)), "
       f"NULL, (SELECT {c}_lo FROM fe), (SELECT {c}_hi FROM fe)"
       for c in ROLES.capped]
)

_DERIVED_SQL = """
  CASE WHEN bmi IS NULL OR bmi < 0 THEN NULL WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal'
       WHEN bmi < 30 THEN 'overweight' ELSE 'obese' END AS bmi_category,
  (coalesce(hypertension_flag, 0) + coalesce(diabetes_flag, 0) + coalesce(ckd_flag, 0))::INTEGER AS comorbidity_count,
  medication_adherence_pct * (1 - genetic_risk_score) AS risk_adjusted_adherence,
  CASE WHEN (CASE WHEN bmi >= 30 THEN 1 ELSE 0 END) + (CASE WHEN fasting_glucose >= 100 THEN 1 ELSE 0 END)
          + (CASE WHEN systolic_bp >= 130 THEN 1 ELSE 0 END) + (CASE WHEN cholesterol_ldl >= 130 THEN 1 ELSE 0 END)
          + (CASE WHEN cholesterol_hdl < 40 THEN 1 ELSE 0 END) >= 3 THEN 1 ELSE 0 END AS metabolic_syndrome_proxy"""

ENGINEER_FEATURES_SQL = f"WITH p AS ({DISTINCT_PATIENTS_SQL})\nSELECT patient_id,{_DERIVED_SQL}\nFROM p"

PREPARED_COHORT_SQL = CAPPED_COHORT_SQL + f",\nprepared AS (SELECT *,{_DERIVED_SQL}\n  FROM c)"

PREPARE_COHORT_SQL = "WITH " + PREPARED_COHORT_SQL + "\nSELECT * FROM prepared"

RISK_BY_BMI_AND_COMORBIDITY_SQL = "WITH " + PREPARED_COHORT_SQL + """
SELECT bmi_category, comorbidity_count, count(*) AS n_patients,
       round_even(avg(high_risk_complication), 4) AS risk_rate, round_even(avg(hba1c), 4) AS mean_hba1c
FROM prepared GROUP BY 1, 2
"""

TABLE_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT patient_id) AS n_distinct_patients, 23 AS n_columns,
       (""" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in PATIENT_COLUMNS) + """) AS n_missing_cells,
       count(*) - count(DISTINCT patient_id) AS n_repeated_rows
FROM patients
"""

DESCRIBE_NUMERIC_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM p"
    for c in ROLES.numeric
)

DESCRIBE_CATEGORICAL_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS n_distinct, "
    f"{_MODE_SUBQ.format(c=c)} AS top, "
    f"(SELECT count(*) FROM p WHERE {c} = {_MODE_SUBQ.format(c=c)}) AS freq FROM p"
    for c in ROLES.categories
)

MISSING_REPORT_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + "), m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, count(*) AS n FROM p"
    for c in PATIENT_COLUMNS
) + """)
SELECT column_name, n_missing, round_even(n_missing / n * 100.0, 2) AS pct_missing
FROM m WHERE n_missing > 0 ORDER BY n_missing DESC, column_name
"""

MINMAX_NORMALIZE_SQL = "WITH p AS (" + DISTINCT_PATIENTS_SQL + ")\nSELECT patient_id, " + ",\n  ".join(
    f"({c} - (SELECT min({c}) FROM p)) / ((SELECT max({c}) FROM p) - (SELECT min({c}) FROM p) + 1e-9) AS {c}"
    for c in ROLES.profile
) + "\nFROM p"

STANDARD_SCALE_SQL = "WITH " + PREPARED_COHORT_SQL + "\nSELECT patient_id, " + ",\n  ".join(
    f"({c} - (SELECT avg({c}) FROM prepared)) / (SELECT CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END FROM prepared) AS {c}"
    for c in ROLES.scaled
) + "\nFROM prepared"

ONE_HOT_ENCODE_SQL = "WITH " + PREPARED_COHORT_SQL + "\nSELECT patient_id, " + ",\n  ".join(
    f"CASE WHEN {c} = '{v}' THEN 1.0 ELSE 0.0 END AS {c}_{v}"
    for c, vals in (("sex", ("F", "M")), ("smoking_status", ("current", "former", "never")),
                    ("alcohol_use", ("heavy", "moderate", "none")),
                    ("bmi_category", ("normal", "obese", "overweight", "underweight")))
    for v in vals
) + "\nFROM prepared"

ORDINAL_ENCODE_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL})
SELECT patient_id,
       CASE physical_activity_level WHEN 'sedentary' THEN 0.0 WHEN 'low' THEN 1.0 WHEN 'moderate' THEN 2.0
            WHEN 'high' THEN 3.0 END AS physical_activity_level
FROM p
"""

_RANGE_CHECKS = [f"CASE WHEN {c} NOT BETWEEN {lo} AND {hi} THEN '{c}' END" for c, (lo, hi) in FORM_RANGES.items()]
_FLAG_CHECKS = [f"CASE WHEN {c} NOT IN (0, 1) THEN '{c}' END" for c in (*ROLES.flags, TARGET)]
_CAT_CHECKS = [
    f"CASE WHEN {c} NOT IN (" + ", ".join(f"'{v}'" for v in vals) + f") THEN '{c}' END"
    for c, vals in FORM_CATEGORIES.items()
]

VALIDATE_PATIENT_DOMAIN_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL}),
v AS (SELECT patient_id, list_sort(list_filter([{', '.join(_RANGE_CHECKS + _FLAG_CHECKS + _CAT_CHECKS)}], lambda x: x IS NOT NULL)) AS violations FROM p)
SELECT patient_id, violations, len(violations)::INTEGER AS n_violations FROM v
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL}),
c AS (SELECT high_risk_complication AS label, count(*) AS n_rows FROM p GROUP BY 1)
SELECT label, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows)::DOUBLE AS weight FROM c
"""

POSITIVE_CLASS_WEIGHT_SQL = f"""
WITH p AS ({DISTINCT_PATIENTS_SQL})
SELECT count(*) FILTER (WHERE high_risk_complication = 0) AS n_negative,
       count(*) FILTER (WHERE high_risk_complication = 1) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE high_risk_complication = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE high_risk_complication = 0)::DOUBLE
                 / count(*) FILTER (WHERE high_risk_complication = 1) END AS positive_weight
FROM p
"""

INGEST_PATIENTS_SQL = DISTINCT_PATIENTS_SQL

