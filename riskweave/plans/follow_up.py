"""Follow patients and the live model over time, and estimate what care actions would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import sigmoid
from ..operators import cleaning, encoding, metrics
from ..operators.explain import LinearWeights, feature_columns, log_odds
from ..operators.features import engineer_features
from ..schema import KEY
from ..session import materialize
from ..sources.tables import read_cohort, read_feature_weights, read_requests
from ..streaming import requests as R
from .evaluation import patient_labels
from .explain import LOGISTIC
from .streams import ACCEPTED_SQL, REQUEST_WEIGHTS_SQL

HIGH_RISK = 0.45


class CohortScorer:
    """The stored logistic weights with fills, fences and encodings fitted on the cohort."""

    def __init__(self, spark: SparkSession, root: str):
        self.cohort = materialize(read_cohort(spark, root))
        self.cleaning = cleaning.fit_cleaning(self.cohort)
        self.encoder = encoding.fit_encoder(materialize(engineer_features(self.cleaning.transform(self.cohort))))
        self.weights = LinearWeights.from_table(read_feature_weights(spark, root), LOGISTIC)

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, probability and ``parts``, what each feature adds to the log-odds; without a null input that has no fill."""
        encoded = self.encoder.transform(engineer_features(self.cleaning.transform(rows)), keep)
        parts = F.array(*[F.lit(w) * x for w, x in zip(self.weights.weights, feature_columns(encoded, self.weights.features))])
        scored = encoded.select(*keep, sigmoid(log_odds(encoded, self.weights)).alias("probability"), parts.alias("parts"))
        return scored.where("probability is not null")


def scored_requests(spark: SparkSession, root: str, scorer: CohortScorer) -> DataFrame:
    """Accepted requests, one row each, with probability and parts; ``at`` orders a patient's requests."""
    accepted = R.validate(read_requests(spark, root)).where("accepted")
    return scorer.score(accepted, ["request_id", KEY, "submitted_at"]).withColumn("at", F.struct("submitted_at", "request_id"))


def track_patient_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: first and latest probability, since when the risk is high without a break, and what raised it most.

    A patient may send very many requests; both steps combine them before they shuffle.
    """
    scorer = CohortScorer(spark, root)
    requests = materialize(scored_requests(spark, root, scorer))
    one = F.struct("probability", "parts")
    patients = materialize(requests.groupBy(KEY).agg(
        F.count("*").alias("n_requests"), F.min_by(one, "at").alias("first"), F.max_by(one, "at").alias("latest"),
        F.max("submitted_at").alias("latest_at"), F.max(F.when(F.col("probability") < HIGH_RISK, F.col("at"))).alias("last_low"),
    ))
    lows = patients.where(F.col("latest.probability") >= HIGH_RISK).select(KEY, "last_low")
    since = requests.select(KEY, "at").join(lows, KEY).where(
        F.col("last_low").isNull() | (F.col("at") > F.col("last_low"))
    ).groupBy(KEY).agg(F.min("at.submitted_at").alias("high_risk_since"))
    rise = F.zip_with("latest.parts", "first.parts", lambda a, b: a - b)
    names = F.array(*map(F.lit, scorer.weights.features))
    driver = F.when(F.array_max(rise) > 0, F.element_at(names, F.array_position(rise, F.array_max(rise)).cast("int")))
    return patients.join(since, KEY, "left").select(
        KEY, "n_requests", F.col("first.probability").alias("first_probability"), F.col("latest.probability").alias("latest_probability"),
        "latest_at", "high_risk_since", driver.alias("top_driver"))


def monitor_model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per month: how the scores of cohort patients' latest requests agree with their known outcomes."""
    requests = scored_requests(spark, root, CohortScorer(spark, root)).join(patient_labels(spark, root), KEY)
    latest = materialize(
        requests.groupBy(F.trunc(F.to_date("submitted_at"), "month").alias("month"), KEY)
        .agg(F.max_by("probability", "at").alias("score"), F.first("label").alias("label")))
    positive, high = F.col("label") == 1, F.col("score") >= HIGH_RISK
    figures = latest.groupBy("month").agg(
        F.count("*").alias("n_patients"), F.count_if(positive).alias("n_positive"), F.avg("score").alias("mean_probability"),
        F.avg(positive.cast("double")).alias("observed_rate"),
        F.avg(F.when(positive, high.cast("double"))).alias("recall"),
        F.avg(F.when(~positive, high.cast("double"))).alias("false_positive_rate"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"))
    ranks = metrics.ranking_metrics(latest, "month").select("month", "roc_auc")
    return figures.join(ranks, "month").select(
        "month", "n_patients", "n_positive", "mean_probability", "observed_rate", "recall", "false_positive_rate", "roc_auc", "brier")


#: Care actions in the order that decides ties: what each does to a patient's raw values.
TARGETS = {
    "adherence_coaching": {"medication_adherence_pct": (">=", 70.0)},
    "metabolic_review": {"hba1c": ("<=", 8.0), "systolic_bp": ("<=", 140.0)},
    "renal_safeguard": {"creatinine": ("<=", 1.5)},
}


def moved(column: str, side: str, target: float) -> Column:
    """A value brought to its target if it lies on the wrong side; null stays null."""
    value = F.col(column)
    return F.when(value < target if side == ">=" else value > target, F.lit(target)).otherwise(value)


def simulate_care_actions(spark: SparkSession, root: str) -> DataFrame:
    """Per patient and care action that would change a value: the probability now and after it, and the action's rank."""
    scorer = CohortScorer(spark, root)
    columns = [c for targets in TARGETS.values() for c in targets]
    variants = [F.struct(F.lit(-1).alias("place"), *columns)]
    for place, targets in enumerate(TARGETS.values()):
        after = {c: moved(c, *targets[c]) if c in targets else F.col(c) for c in columns}
        changes = [F.coalesce(after[c] != F.col(c), F.lit(False)) for c in targets]
        variants.append(F.when(F.greatest(*changes, F.lit(False)), F.struct(F.lit(place).alias("place"), *[x.alias(c) for c, x in after.items()])))
    rows = scorer.cohort.withColumn("variant", F.explode(F.array_compact(F.array(*variants))))
    rows = rows.drop(*columns).select("*", "variant.*").drop("variant")
    own = Window.partitionBy(KEY)  # at most four rows
    scored = scorer.score(rows, [KEY, "place"]).withColumn("probability_now", F.max(F.when(F.col("place") < 0, F.col("probability"))).over(own))
    rank = F.row_number().over(own.orderBy("probability", "place"))
    return scored.where("place >= 0").select(
        KEY, F.element_at(F.array(*map(F.lit, TARGETS)), F.col("place") + 1).alias("action"), rank.alias("rank"),
        "probability_now", F.col("probability").alias("probability_after"))


# ================================================================ the same results in DuckDB SQL

_SCORED = REQUEST_WEIGHTS_SQL + """,
sr AS (SELECT ra.request_id, ra.patient_id, ra.submitted_at::TIMESTAMP AS submitted_at, s.probability FROM ra JOIN (
    SELECT request_id, 1 / (1 + exp(-((SELECT weight FROM feature_weights WHERE model = 'logistic_regression' AND position = -1)
           + sum(weight * value)))) AS probability
    FROM rlong JOIN w USING (feature) GROUP BY request_id HAVING count(value) = (SELECT count(*) FROM w)) s USING (request_id))"""

TRACK_PATIENT_RISK_SQL = _SCORED + """,
o AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY submitted_at, request_id) AS i,
             row_number() OVER (PARTITION BY patient_id ORDER BY submitted_at DESC, request_id DESC) AS back FROM sr),
low AS (SELECT patient_id, max(i) AS i FROM o WHERE probability < 0.45 GROUP BY 1),
rise AS (SELECT a.patient_id, w.feature, w.position, w.weight * lb.value - w.weight * la.value AS rise
         FROM o a JOIN o b ON a.patient_id = b.patient_id AND a.i = 1 AND b.back = 1
         JOIN rlong la ON la.request_id = a.request_id JOIN rlong lb ON lb.request_id = b.request_id AND lb.feature = la.feature
         JOIN w ON w.feature = la.feature),
top AS (SELECT patient_id, feature FROM rise WHERE rise > 0 QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY rise DESC, position) = 1)
SELECT o.patient_id, count(*) AS n_requests, max(probability) FILTER (WHERE o.i = 1) AS first_probability,
       max(probability) FILTER (WHERE back = 1) AS latest_probability, max(submitted_at) AS latest_at,
       min(submitted_at) FILTER (WHERE o.i > coalesce(low.i, 0)) AS high_risk_since, any_value(top.feature) AS top_driver
FROM o LEFT JOIN low USING (patient_id) LEFT JOIN top USING (patient_id) GROUP BY o.patient_id
"""

MONITOR_MODEL_PERFORMANCE_SQL = _SCORED + """,
y AS (SELECT DISTINCT patient_id, high_risk_complication AS y FROM patients),
l AS (SELECT date_trunc('month', submitted_at)::DATE AS month, patient_id, probability AS p, y FROM sr JOIN y USING (patient_id)
      QUALIFY row_number() OVER (PARTITION BY date_trunc('month', submitted_at), patient_id ORDER BY submitted_at DESC, request_id DESC) = 1)
SELECT month, count(*) AS n_patients, count(*) FILTER (WHERE y = 1) AS n_positive, avg(p) AS mean_probability, avg(y) AS observed_rate,
       avg((p >= 0.45)::INTEGER) FILTER (WHERE y = 1) AS recall, avg((p >= 0.45)::INTEGER) FILTER (WHERE y = 0) AS false_positive_rate,
       (SELECT avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END)
        FROM l a JOIN l b ON a.month = b.month AND a.y = 1 AND b.y = 0 WHERE a.month = l.month) AS roc_auc,
       avg((p - y) ^ 2) AS brier
FROM l GROUP BY month
"""

_VARIANTS = """ra AS (
  SELECT * REPLACE (greatest(medication_adherence_pct, 70.0) AS medication_adherence_pct), patient_id || '/0' AS request_id
  FROM p WHERE medication_adherence_pct < 70
  UNION ALL SELECT * REPLACE (CASE WHEN hba1c > 8 THEN 8.0 ELSE hba1c END AS hba1c, CASE WHEN systolic_bp > 140 THEN 140.0 ELSE systolic_bp END AS systolic_bp),
         patient_id || '/1' FROM p WHERE hba1c > 8 OR systolic_bp > 140
  UNION ALL SELECT * REPLACE (1.5 AS creatinine), patient_id || '/2' FROM p WHERE creatinine > 1.5
  UNION ALL SELECT *, patient_id || '/now' FROM p)"""

SIMULATE_CARE_ACTIONS_SQL = REQUEST_WEIGHTS_SQL.replace(ACCEPTED_SQL, _VARIANTS) + """,
s AS (SELECT split_part(request_id, '/', 1) AS patient_id, split_part(request_id, '/', 2) AS place,
             1 / (1 + exp(-((SELECT weight FROM feature_weights WHERE model = 'logistic_regression' AND position = -1)
                            + sum(weight * value)))) AS probability
      FROM rlong JOIN w USING (feature) GROUP BY request_id HAVING count(value) = (SELECT count(*) FROM w))
SELECT a.patient_id, ['adherence_coaching', 'metabolic_review', 'renal_safeguard'][a.place::INTEGER + 1] AS action,
       (row_number() OVER (PARTITION BY a.patient_id ORDER BY a.probability, a.place))::INTEGER AS rank,
       n.probability AS probability_now, a.probability AS probability_after
FROM s a JOIN s n ON n.patient_id = a.patient_id AND n.place = 'now' AND a.place <> 'now'
"""
