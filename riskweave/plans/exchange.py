"""The cohort as CSV for outside tools, and the patient registry kept up to date from scoring requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import KEY, PATIENT_SCHEMA, TARGET
from ..session import checkpoint_dir
from ..sources.tables import SchemaMismatch, read_declared, read_patients, read_requests, table_path
from ..streaming.requests import validate
from .streams import VALIDATED_REQUESTS_SQL

CSV_OPTIONS = {
    "header": True, "escape": '"', "nullValue": "", "emptyValue": "", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header each, replacing an earlier table; NaN counts as missing."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles}).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Load CSV files with a header as ``declared``, matching columns by name; a missing one fails."""
    text = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    missing = [f.name for f in declared.fields if f.name not in text.columns]
    if missing:
        raise SchemaMismatch(f"{path}: missing column " + ", ".join(missing))
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def exchange_cohort_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every raw patient row, after a round trip through CSV."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/cohort-csv-{uuid.uuid4().hex}"
    write_csv_table(read_declared(spark, table_path(root, "patients"), PATIENT_SCHEMA, "patients"), path)
    return read_csv_table(spark, path, PATIENT_SCHEMA)


INPUT_COLUMNS = [f.name for f in PATIENT_SCHEMA.fields if f.name not in (KEY, TARGET)]


def updated_registry(cohort: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per patient of either table: each input's newest known request value, else the cohort's."""
    when = F.struct("submitted_at", "request_id")
    newest = requests.groupBy(KEY).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), when)).alias(f"new_{c}") for c in INPUT_COLUMNS],
        F.count(F.lit(1)).alias("n_requests"), F.max("submitted_at").alias("last_request_at"))
    return cohort.join(newest, KEY, "full").select(
        KEY, *[F.coalesce(f"new_{c}", c).alias(c) for c in INPUT_COLUMNS], TARGET,
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"), "last_request_at")


def run_refresh_patient_registry(spark: SparkSession, root: str, path: str) -> None:
    """Write the refreshed registry table to ``path``."""
    requests = validate(read_requests(spark, root)).where("accepted")
    updated_registry(read_patients(spark, root).dropDuplicates([KEY]), requests).write.parquet(path)


def refresh_patient_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's record, brought up to date from the accepted scoring requests."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/registry-{uuid.uuid4().hex}"
    run_refresh_patient_registry(spark, root, path)
    return spark.read.parquet(path)


# ================================================================ the same results in DuckDB SQL

EXCHANGE_COHORT_CSV_SQL = "SELECT " + ", ".join(
    f"CASE WHEN NOT isnan({f.name}) THEN {f.name} END AS {f.name}" if isinstance(f.dataType, T.DoubleType)
    else f"nullif({f.name}, '') AS {f.name}" if isinstance(f.dataType, T.StringType) else f.name
    for f in PATIENT_SCHEMA.fields) + " FROM patients"

REFRESH_PATIENT_REGISTRY_SQL = "WITH " + VALIDATED_REQUESTS_SQL + """,
ra AS (SELECT * FROM rv WHERE len(violations) = 0),
n AS (SELECT patient_id, count(*) AS n_requests, max(submitted_at)::TIMESTAMP AS last_request_at,
             """ + ", ".join(
    f"(list({c} ORDER BY submitted_at DESC, request_id DESC) FILTER (WHERE {c} IS NOT NULL))[1] AS {c}" for c in INPUT_COLUMNS
) + """ FROM ra GROUP BY patient_id),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients)
SELECT patient_id, """ + ", ".join(f"coalesce(n.{c}, p.{c}) AS {c}" for c in INPUT_COLUMNS) + """,
       high_risk_complication, coalesce(n_requests, 0) AS n_requests, last_request_at
FROM p FULL JOIN n USING (patient_id)
"""
