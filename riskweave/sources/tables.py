"""Typed table readers.

Every table is read with its declared schema; a file whose columns are
missing or typed differently fails the read instead of being coerced.
Paths are given by the caller: ``root`` is a folder holding
``<name>.parquet`` files (local, HDFS or object store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(declared.elementType, stored.elementType)
    return type(declared) is type(stored)


def check_schema(stored: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise ``SchemaMismatch`` naming every missing or retyped column."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(f.dataType, have[f.name]):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with ``declared`` as its schema, after checking the stored one.

    The footer check reads metadata only; the scan itself then uses the
    declared schema, so no type inference happens and column pruning and
    filter pushdown reach the Parquet reader.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, declared, what or path)
    df = spark.read.schema(declared).parquet(path)
    return df.select([f.name for f in declared.fields])


def finite_or_null(c) -> F.Column:
    """NaN and +/-infinity become NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def read_patients(spark: SparkSession, root: str) -> DataFrame:
    """Raw cohort export as stored: repeated exports kept, NaN turned into NULL."""
    df = read_declared(spark, table_path(root, "patients"), S.PATIENT_SCHEMA, "patients")
    doubles = [f.name for f in S.PATIENT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: finite_or_null(c) for c in doubles})


def distinct_patients(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per patient. Repeated exports are identical copies, so the key decides.

    ``dropDuplicates`` on the key plans a partial aggregate before the
    shuffle, so a key repeated many times is combined on the map side.
    """
    return df.dropDuplicates([key])


def read_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw cohort, one row per distinct patient."""
    return distinct_patients(read_patients(spark, root))


def read_model_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "model_scores"), S.MODEL_SCORES_SCHEMA, "model_scores")


def read_feature_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "feature_weights"), S.FEATURE_WEIGHTS_SCHEMA, "feature_weights")


def read_tuning_trials(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "tuning_trials"), S.TUNING_TRIALS_SCHEMA, "tuning_trials")


def read_image_logits(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "image_logits"), S.IMAGE_LOGITS_SCHEMA, "image_logits")


def read_binary_files(spark: SparkSession, root: str, name: str = "fundus_files") -> DataFrame:
    return read_declared(spark, table_path(root, name), S.BINARY_FILE_SCHEMA, name)


def read_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "embeddings"), S.EMBEDDINGS_SCHEMA, "embeddings")


def read_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "customer"), S.CUSTOMER_KEY_SCHEMA, "customer")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests as a batch (the stream reader is in ``riskweave.streaming``)."""
    return read_declared(spark, table_path(root, "score_requests"), S.REQUEST_SCHEMA, "score_requests")
