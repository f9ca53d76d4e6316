"""Declared schemas and column roles of the cohort tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Patient columns in export order: (name, Spark type).
PATIENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("patient_id", T.StringType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("bmi", T.DoubleType()),
    ("smoking_status", T.StringType()),
    ("alcohol_use", T.StringType()),
    ("years_since_diagnosis", T.DoubleType()),
    ("hypertension_flag", T.IntegerType()),
    ("diabetes_flag", T.IntegerType()),
    ("ckd_flag", T.IntegerType()),
    ("family_history_flag", T.IntegerType()),
    ("hba1c", T.DoubleType()),
    ("fasting_glucose", T.DoubleType()),
    ("systolic_bp", T.DoubleType()),
    ("diastolic_bp", T.DoubleType()),
    ("cholesterol_ldl", T.DoubleType()),
    ("cholesterol_hdl", T.DoubleType()),
    ("creatinine", T.DoubleType()),
    ("physical_activity_level", T.StringType()),
    ("diet_score", T.DoubleType()),
    ("medication_adherence_pct", T.DoubleType()),
    ("genetic_risk_score", T.DoubleType()),
    ("high_risk_complication", T.IntegerType()),
)

PATIENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PATIENT_FIELDS])
PATIENT_COLUMNS = [n for n, _ in PATIENT_FIELDS]
TARGET = "high_risk_complication"
KEY = "patient_id"

# The 21 model inputs of a scoring request (patient columns without key and label).
INPUT_COLUMNS = PATIENT_COLUMNS[1:-1]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("patient_id", T.StringType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in PATIENT_FIELDS[1:-1]]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("patient_id", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

FEATURE_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)

TUNING_TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType(), True),
        T.StructField("study_id", T.LongType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("trial_number", T.IntegerType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("cv_roc_auc", T.DoubleType(), True),
        T.StructField("params", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)

IMAGE_LOGITS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("epoch", T.IntegerType(), True),
        T.StructField("phase", T.StringType(), True),
        T.StructField("logits", T.ArrayType(T.FloatType(), True), True),
    ]
)

# Same layout as Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType(), True),
        T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)

CUSTOMER_KEY_SCHEMA = T.StructType([T.StructField("c_custkey", T.LongType(), True)])


@dataclass(frozen=True)
class CohortRoles:
    """Which columns play which part in cleaning, profiling and encoding."""

    median_fill: tuple[str, ...] = ("hba1c", "fasting_glucose", "creatinine")
    mean_fill: tuple[str, ...] = ("diet_score", "medication_adherence_pct")
    categories: tuple[str, ...] = ("sex", "smoking_status", "alcohol_use", "physical_activity_level")
    capped: tuple[str, ...] = ("bmi", "hba1c", "fasting_glucose", "creatinine", "systolic_bp", "diastolic_bp")
    flags: tuple[str, ...] = ("hypertension_flag", "diabetes_flag", "ckd_flag", "family_history_flag")
    # Clinical columns compared between outcome classes and correlated with the outcome.
    clinical: tuple[str, ...] = (
        "age", "bmi", "hba1c", "fasting_glucose", "systolic_bp", "diastolic_bp",
        "cholesterol_ldl", "cholesterol_hdl", "creatinine", "medication_adherence_pct",
        "diet_score", "genetic_risk_score", "years_since_diagnosis",
    )
    # Labs drawn as per-class histograms and density curves.
    key_labs: tuple[str, ...] = (
        "hba1c", "fasting_glucose", "creatinine", "medication_adherence_pct", "genetic_risk_score", "bmi",
    )
    # Columns profiled per segment and rescaled for side-by-side comparison.
    profile: tuple[str, ...] = (
        "age", "bmi", "hba1c", "fasting_glucose", "systolic_bp", "medication_adherence_pct", "genetic_risk_score",
    )
    # Encoder inputs, in output order: 20 scaled numerics, 4 one-hot columns, 1 ordinal column.
    scaled: tuple[str, ...] = (
        "hba1c", "fasting_glucose", "creatinine", "diet_score", "medication_adherence_pct",
        "age", "bmi", "years_since_diagnosis", "systolic_bp", "diastolic_bp",
        "cholesterol_ldl", "cholesterol_hdl", "genetic_risk_score",
        "comorbidity_count", "risk_adjusted_adherence", "metabolic_syndrome_proxy",
        "hypertension_flag", "diabetes_flag", "ckd_flag", "family_history_flag",
    )
    one_hot: tuple[str, ...] = ("sex", "smoking_status", "alcohol_use", "bmi_category")
    ordinal: tuple[str, ...] = ("physical_activity_level",)
    # Natural order of activity levels, coded 0..3.
    activity_levels: tuple[str, ...] = ("sedentary", "low", "moderate", "high")
    numeric: tuple[str, ...] = field(default_factory=lambda: tuple(
        n for n, t in PATIENT_FIELDS if isinstance(t, (T.IntegerType, T.DoubleType))
    ))


ROLES = CohortRoles()

# Inclusive ranges of the intake form, per numeric input.
FORM_RANGES: dict[str, tuple[float, float]] = {
    "age": (18, 85),
    "bmi": (16, 45),
    "years_since_diagnosis": (0, 30),
    "hba1c": (4, 14),
    "fasting_glucose": (70, 400),
    "systolic_bp": (90, 200),
    "diastolic_bp": (60, 130),
    "cholesterol_ldl": (50, 250),
    "cholesterol_hdl": (20, 100),
    "creatinine": (0.4, 10),
    "diet_score": (0, 10),
    "medication_adherence_pct": (0, 100),
    "genetic_risk_score": (0, 1),
}

# Allowed values of the form's category inputs.
FORM_CATEGORIES: dict[str, tuple[str, ...]] = {
    "sex": ("M", "F"),
    "smoking_status": ("never", "former", "current"),
    "alcohol_use": ("none", "moderate", "heavy"),
    "physical_activity_level": ("sedentary", "low", "moderate", "high"),
}
