"""Missing-value filling and outlier capping, as a fit/transform pair.

``fit_cleaning`` computes every statistic on the cluster in a handful of
aggregate passes (medians and quartiles exactly, by bracketed selection;
means and modes by map-side-combined aggregates). The fitted
``CleaningModel`` is a few numbers per column; ``transform`` is a pure
projection with no shuffle, so the same model cleans a batch, a stream or
one request the same way.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..schema import ROLES


def median_fills(df: DataFrame, columns) -> dict[str, float | None]:
    """Interpolated median of each column's non-null values (mean of the middle two for even counts)."""
    q = exact_quantiles(df, list(columns), [0.5])
    return {c: q[(c, 0.5)] for c in columns}


def mean_fills(df: DataFrame, columns) -> dict[str, float | None]:
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def value_counts_long(df: DataFrame, columns) -> DataFrame:
    """(column_name, value, n) for every non-null value of the given string columns.

    One scan; the ``groupBy`` combines on the map side, so a value held by
    a third of the rows costs one partial count per task.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("x")
    ).select("x.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def most_frequent(df: DataFrame, columns) -> DataFrame:
    """Per column: the value held by most rows, ties to the smallest by code point, with counts.

    Columns: column_name, count (non-null), n_distinct, top, freq.
    """
    counts = value_counts_long(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(F.when(F.col("_r") == 1, F.col("value"))).alias("top"),
        F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("freq"),
    )


def mode_fills(df: DataFrame, columns) -> dict[str, str | None]:
    rows = most_frequent(df, columns).select("column_name", "top").collect()
    found = {r["column_name"]: r["top"] for r in rows}
    return {c: found.get(c) for c in columns}


def fill_expr(c: str, value) -> F.Column:
    if value is None:
        return F.col(c)
    return F.coalesce(F.col(c), F.lit(value))


def cap_expr(c: str, lower: float | None, upper: float | None) -> F.Column:
    """Clip to [lower, upper]; NULL stays NULL (unlike least/greatest, which would return a bound)."""
    x = F.col(c)
    if lower is None or upper is None:
        return x
    return F.when(x < F.lit(lower), F.lit(lower)).when(x > F.lit(upper), F.lit(upper)).otherwise(x)


def tukey_fences(df: DataFrame, columns, k: float = 1.5) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """(q1, q3, lower, upper) per column with exact interpolated quartiles."""
    q = exact_quantiles(df, list(columns), [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def approx_tukey_fences(df: DataFrame, columns, accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """Fences from sketch quartiles, in one pass, plus exact counts outside them in a second.

    The sketch's rank error is at most n / accuracy, so with the default the
    quartiles are within 0.0001·n ranks of the true ones. Columns:
    column_name, q1, q3, lower, upper, n_below, n_above.
    """
    row = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c) for c in columns]).first()
    fences = {}
    for c in columns:
        qs = row[c]
        if qs is None:
            fences[c] = (None, None, None, None)
        else:
            q1, q3 = float(qs[0]), float(qs[1])
            fences[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return fence_counts(df, fences)


def quantile_sketches(df: DataFrame, columns, batch: str, size: int = 1600) -> DataFrame:
    """batch, column_name, n_values and sketch: what fences need to know of a batch of patients, in some kilobytes.

    Append the rows to a stored table. ``sketch_fences`` then covers all
    batches without reading their patients again. Columns without values have
    no row; NaN counts as no value.
    """
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]))
    return (
        df.select(value.alias("v")).select("v.*").where("x IS NOT NULL AND NOT isnan(x)")
        .groupBy("column_name").agg(F.count("x").alias("n_values"), F.kll_sketch_agg_double("x", F.lit(size)).alias("sketch"))
        .select(F.lit(batch).alias("batch"), "column_name", "n_values", "sketch")
    )


def sketch_fences(sketches: DataFrame, k: float = 1.5) -> DataFrame:
    """column_name, n_values, q1, q3, lower and upper over all batches in a table of ``quantile_sketches``.

    A batch that was stored twice, as after a retry, counts once.
    """
    merged = sketches.dropDuplicates(["batch", "column_name"]).groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    q1, q3 = (F.kll_sketch_get_quantile_double("sketch", F.lit(share)) for share in (0.25, 0.75))
    spread = F.lit(k) * (F.col("q3") - F.col("q1"))
    return merged.select("column_name", "n_values", q1.alias("q1"), q3.alias("q3")).withColumns(
        {"lower": F.col("q1") - spread, "upper": F.col("q3") + spread}
    )


def fence_counts(df: DataFrame, fences: dict) -> DataFrame:
    """Rows per column: fences and exact counts strictly outside them (one pass)."""
    aggs = []
    for c, (_q1, _q3, lo, hi) in fences.items():
        aggs.append(F.count_if(F.col(c) < F.lit(lo)).alias(f"{c}__below") if lo is not None
                    else F.lit(None).cast("long").alias(f"{c}__below"))
        aggs.append(F.count_if(F.col(c) > F.lit(hi)).alias(f"{c}__above") if hi is not None
                    else F.lit(None).cast("long").alias(f"{c}__above"))
    counts = df.agg(*aggs)
    return counts.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(q3).cast("double").alias("q3"),
                F.lit(lo).cast("double").alias("lower"),
                F.lit(hi).cast("double").alias("upper"),
                F.col(f"{c}__below").alias("n_below"),
                F.col(f"{c}__above").alias("n_above"),
            )
            for c, (q1, q3, lo, hi) in fences.items()
        ])).alias("x")
    ).select("x.*")


@dataclass
class CleaningModel:
    """Fill values and capping fences fitted on a cohort."""

    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    fences: dict[str, list] = field(default_factory=dict)  # column -> [q1, q3, lower, upper]

    def fill(self, df: DataFrame) -> DataFrame:
        values = {**self.medians, **self.means, **self.modes}
        present = {c: v for c, v in values.items() if c in df.columns}
        return df.withColumns({c: fill_expr(c, v) for c, v in present.items()})

    def cap(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: cap_expr(c, f[2], f[3]) for c, f in self.fences.items() if c in df.columns})

    def transform(self, df: DataFrame) -> DataFrame:
        return self.cap(self.fill(df))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "CleaningModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write as a one-line JSON text file through Spark (any Hadoop file system)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CleaningModel":
        return cls.from_json(spark.read.text(path).first()["value"])


def fit_cleaning(df: DataFrame, roles=ROLES) -> CleaningModel:
    """Fit fills on ``df`` (one row per patient), then fences on the filled values."""
    medians = median_fills(df, roles.median_fill)
    means = mean_fills(df, roles.mean_fill)
    modes = mode_fills(df, roles.categories)
    model = CleaningModel(medians=medians, means=means, modes=modes)
    filled = model.fill(df.select(*roles.capped, *[c for c in (*roles.median_fill, *roles.mean_fill) if c not in roles.capped]))
    model.fences = {c: list(v) for c, v in tukey_fences(filled, roles.capped).items()}
    return model


def cleaning_audit(df: DataFrame, model: CleaningModel, roles=ROLES) -> DataFrame:
    """Per cleaned column: nulls filled (step fill) and values outside the fences (step cap).

    Columns: column_name, step, n_affected, fill_value, lower, upper.
    One aggregate pass over ``df`` counts everything: fills are counted on
    the raw values and capping on the filled ones, in the same scan.
    """
    fill_values = {**model.medians, **model.means}
    all_fills = {**fill_values, **model.modes}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"fill__{c}") for c in fill_values]
    for c in roles.capped:
        lo, hi = model.fences[c][2], model.fences[c][3]
        x = fill_expr(c, all_fills.get(c))
        aggs.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"cap__{c}")
                    if lo is not None else F.lit(0).cast("long").alias(f"cap__{c}"))
    row = df.agg(*aggs).first()
    rows = [(c, "fill", int(row[f"fill__{c}"]), v, None, None) for c, v in fill_values.items()]
    rows += [(c, "cap", int(row[f"cap__{c}"]), None, model.fences[c][2], model.fences[c][3]) for c in roles.capped]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, step string, n_affected long, fill_value double, lower double, upper double"
    )
