"""Feature encoding: standard scaling, one-hot and ordinal codes, min-max rescaling.

``fit_encoder`` gathers every statistic in two aggregate passes (means and
population standard deviations in one; sorted vocabularies in one); the
fitted ``EncoderModel`` turns a row into the 33 ordered model features
with one projection and no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import ROLES


def scale_stats(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population sd) per column in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def scale_expr(c: str, mean: float | None, sd: float | None) -> Column:
    """(x − mean) / sd; a zero sd divides by 1."""
    if mean is None:
        return F.lit(None).cast("double")
    div = 1.0 if not sd else sd
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(div)


def vocabularies(df: DataFrame, columns) -> dict[str, list[str]]:
    """Distinct non-null values per column, sorted by code point, from one grouped pass."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns])).alias("x")
    ).select("x.*").where(F.col("v").isNotNull())
    rows = long.groupBy("k", "v").count().select("k", "v").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["k"]].append(r["v"])
    # Python sorts str by code point, which is also UTF-8 byte order.
    return {c: sorted(v) for c, v in out.items()}


def one_hot_exprs(c: str, values: list[str]) -> dict[str, Column]:
    """Indicator per seen value; NULL or unseen values give zeros."""
    return {f"{c}_{v}": F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values}


def ordinal_expr(c: str, levels) -> Column:
    """0.0 .. len(levels)-1 in the given order; NULL stays NULL; any other value fails the job."""
    x = F.col(c)
    expr = F.when(x.isNull(), F.lit(None).cast("double"))
    for i, level in enumerate(levels):
        expr = expr.when(x == F.lit(level), F.lit(float(i)))
    return expr.otherwise(F.raise_error(F.concat(F.lit(f"unknown {c} value: '"), x, F.lit("'"))).cast("double"))


def minmax_stats(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for c in columns for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns}


def minmax_expr(c: str, lo: float | None, hi: float | None, eps: float = 1e-9) -> Column:
    """(x − min) / (max − min + eps); lies in [0, 1)."""
    if lo is None:
        return F.lit(None).cast("double")
    return (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo) + eps)


def minmax_normalize(df: DataFrame, columns, key: str = "patient_id") -> DataFrame:
    stats = minmax_stats(df, columns)
    return df.select(key, *[minmax_expr(c, *stats[c]).alias(c) for c in columns])


@dataclass
class EncoderModel:
    """Fitted encoder: scaling statistics, one-hot vocabularies and ordinal levels."""

    scaled: list[str] = field(default_factory=lambda: list(ROLES.scaled))
    scale: dict[str, list] = field(default_factory=dict)  # column -> [mean, sd]
    one_hot: dict[str, list[str]] = field(default_factory=dict)  # column -> sorted values, in column order
    ordinal: dict[str, list[str]] = field(default_factory=dict)  # column -> levels

    def feature_names(self) -> list[str]:
        names = list(self.scaled)
        for c, values in self.one_hot.items():
            names += [f"{c}_{v}" for v in values]
        names += list(self.ordinal)
        return names

    def feature_exprs(self, missing_at_mean: bool = False) -> dict[str, Column]:
        """Column expression per feature; with ``missing_at_mean`` a NULL scaled input becomes 0,
        the value of the fitted mean, so a row with a gap can still be scored."""
        exprs: dict[str, Column] = {c: scale_expr(c, *self.scale[c]) for c in self.scaled}
        if missing_at_mean:
            exprs = {c: F.coalesce(e, F.lit(0.0)) for c, e in exprs.items()}
        for c, values in self.one_hot.items():
            exprs.update(one_hot_exprs(c, values))
        for c, levels in self.ordinal.items():
            exprs[c] = ordinal_expr(c, levels)
        return exprs

    def transform(self, df: DataFrame, keep=("patient_id",)) -> DataFrame:
        """Keep columns plus the encoded features, in manifest order."""
        exprs = self.feature_exprs()
        return df.select(*[c for c in keep if c in df.columns], *[exprs[n].alias(n) for n in self.feature_names()])

    def vector_transform(self, df: DataFrame, keep=("patient_id",), out: str = "features") -> DataFrame:
        """Same, with the features packed into one MLlib vector column."""
        from pyspark.ml.functions import array_to_vector

        exprs = self.feature_exprs()
        arr = F.array(*[exprs[n].cast("double") for n in self.feature_names()])
        return df.select(*[c for c in keep if c in df.columns], array_to_vector(arr).alias(out))

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(enumerate(self.feature_names())), "position int, feature string")

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "EncoderModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncoderModel":
        return cls.from_json(spark.read.text(path).first()["value"])


def fit_encoder(df: DataFrame, roles=ROLES) -> EncoderModel:
    """Fit on the prepared cohort: scales of the numeric inputs, vocabularies of the nominal ones."""
    stats = scale_stats(df, roles.scaled)
    vocab = vocabularies(df, roles.one_hot)
    return EncoderModel(
        scaled=list(roles.scaled),
        scale={c: list(v) for c, v in stats.items()},
        one_hot={c: vocab[c] for c in roles.one_hot},
        ordinal={c: list(roles.activity_levels) for c in roles.ordinal},
    )
