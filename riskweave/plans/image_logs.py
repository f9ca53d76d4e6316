"""Jobs over logged image-model logits: class scores, referrals, confusion, loss curves, model choice."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import image_scores as IS
from ..operators.metrics import multiclass_from_pairs
from ..session import checkpoint_dir
from ..sources.tables import read_image_logits

FINAL_EPOCH = 10
PREFERRED_MODEL = "transfer_head"


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return IS.class_probabilities(read_image_logits(spark, root))


def referral_decision(spark: SparkSession, root: str, model: str = PREFERRED_MODEL, epoch: int = FINAL_EPOCH) -> DataFrame:
    logits = read_image_logits(spark, root).where((F.col("model") == model) & (F.col("epoch") == epoch))
    probs = IS.class_probabilities(logits, keys=("path",))
    refer, advice = IS.referral(F.col("predicted_class_id"))
    return probs.select("path", "predicted_class_id", "predicted_class_name",
                        refer.alias("refer_to_specialist"), advice.alias("recommendation"))


def _final_test(spark: SparkSession, root: str) -> DataFrame:
    labelled = IS.labelled_logits(read_image_logits(spark, root))
    return labelled.where((F.col("split") == "test") & (F.col("epoch") == FINAL_EPOCH))


def image_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return IS.confusion_grid(_final_test(spark, root))


def loss_and_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return IS.loss_and_accuracy(IS.labelled_logits(read_image_logits(spark, root)))


def training_history(spark: SparkSession, root: str) -> DataFrame:
    return IS.training_history(IS.labelled_logits(read_image_logits(spark, root)))


HISTORY_DOCUMENT_SCHEMA = (
    "map<string, array<struct<epoch:int, phase:string, train_loss:double, train_acc:double, val_loss:double, val_acc:double>>>"
)


def write_training_log(history: DataFrame, path: str) -> None:
    """Write the training history as one JSON document: model name to its epoch records, epochs ascending.

    The document has one record per model and epoch, whatever the number of images.
    """
    record = F.struct(*[F.col(c).cast(t).alias(c) for c, t in (
        ("epoch", "int"), ("phase", "string"), ("train_loss", "double"), ("train_acc", "double"),
        ("val_loss", "double"), ("val_acc", "double"))])
    models = history.groupBy("model").agg(F.array_sort(F.collect_list(record)).alias("epochs"))
    document = models.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("model", "epochs")))).alias("value"))
    document.coalesce(1).write.text(path)


def read_training_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per model with its epoch records, from the nested JSON document."""
    document = spark.read.text(path, wholetext=True).select(F.from_json("value", HISTORY_DOCUMENT_SCHEMA).alias("log"))
    return document.select(F.explode("log").alias("model", "epochs"))


def select_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each image model's epoch of lowest validation loss, taken from the written training log."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/training-log-{uuid.uuid4().hex}"
    write_training_log(training_history(spark, root), path)
    known = F.filter("epochs", lambda e: e["val_loss"].isNotNull())
    ranked = F.array_sort(known, lambda a, b: F.when(a["val_loss"] < b["val_loss"], -1).when(
        a["val_loss"] > b["val_loss"], 1).otherwise(a["epoch"] - b["epoch"]))
    return read_training_log(spark, path).select(
        "model", F.get(ranked, F.lit(0)).alias("best"), F.element_at("epochs", -1).alias("last")
    ).select("model", F.col("best.epoch").alias("best_epoch"), "best.phase", "best.train_loss", "best.val_loss", "best.val_acc",
             F.col("last.epoch").alias("last_epoch"), F.col("last.val_loss").alias("last_val_loss"))


def evaluate_image_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, macro F1 and recall per grade at the final epoch on test images, with the champion
    (highest macro F1, the embedding-head model winning ties)."""
    board = multiclass_from_pairs(_final_test(spark, root), 4)
    # One row per image model: a global window over a handful of rows.
    order = Window.orderBy(F.col("macro_f1").desc_nulls_last(),
                           (F.col("model") != F.lit(PREFERRED_MODEL)).cast("int"), F.col("model"))
    return board.withColumn("is_champion", F.row_number().over(order) == 1)


def run_evaluate_image_models(spark: SparkSession, root: str, networks: dict[str, str], out_dir: str) -> str:
    """Write the confusion counts and figures of all models, and the champion's network where grading loads it.

    ``networks`` names the folder of each model's saved network. Returns the
    folder of the champion's copy, for ``image_models.grade_images``.
    """
    image_confusion_matrix(spark, root).write.mode("overwrite").parquet(f"{out_dir}/confusion")
    evaluate_image_models(spark, root).write.mode("overwrite").parquet(f"{out_dir}/figures")
    champion = spark.read.parquet(f"{out_dir}/figures").where("is_champion").first()["model"]
    network = MultilayerPerceptronClassificationModel.load(networks[champion])
    network.write().overwrite().save(f"{out_dir}/champion")
    return f"{out_dir}/champion"


# ================================================================ the same results in DuckDB SQL

LABELLED_LOGITS_SQL = r"""
l AS (SELECT path, model, epoch, phase, logits,
             regexp_extract(path, '/screening/([^/]+)/([^/]+)/[^/]+$', 1) AS split,
             CAST(regexp_extract(regexp_extract(path, '/screening/([^/]+)/([^/]+)/[^/]+$', 2), '^(\d)', 1) AS INTEGER) AS actual,
             (list_position(logits, list_max(logits)) - 1)::INTEGER AS predicted,
             list_max(logits)::DOUBLE + ln(list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)))) AS lse
      FROM image_logits WHERE logits IS NOT NULL),
ce AS (SELECT *, lse - logits[actual + 1]::DOUBLE AS loss, CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END AS hit FROM l)"""

_NAMES_SQL = "['No DR (Healthy)', 'Mild DR', 'Moderate DR', 'Severe DR']"

CLASS_PROBABILITIES_SQL = f"""
WITH p AS (
  SELECT path, model, epoch, (list_position(logits, list_max(logits)) - 1)::INTEGER AS predicted_class_id,
         list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)) AS ex
  FROM image_logits WHERE logits IS NOT NULL),
q AS (SELECT *, list_transform(ex, lambda x: x / list_sum(ex)) AS pr FROM p)
SELECT path, model, epoch, predicted_class_id, {_NAMES_SQL}[predicted_class_id + 1] AS predicted_class_name,
       pr[predicted_class_id + 1] AS confidence,
       map({_NAMES_SQL}, list_transform(pr, lambda x: round_even(x * 10000, 0) / 10000)) AS confidence_scores
FROM q
"""

REFERRAL_DECISION_SQL = f"""
WITH p AS (
  SELECT path, (list_position(logits, list_max(logits)) - 1)::INTEGER AS g
  FROM image_logits WHERE logits IS NOT NULL AND model = 'transfer_head' AND epoch = 10)
SELECT path, g AS predicted_class_id, {_NAMES_SQL}[g + 1] AS predicted_class_name, g IN (2, 3) AS refer_to_specialist,
       CASE WHEN g IN (2, 3) THEN 'URGENT: Refer patient to an ophthalmologist for detailed retinal examination.'
            ELSE 'Routine annual diabetic eye screening recommended.' END AS recommendation
FROM p
"""

IMAGE_CONFUSION_MATRIX_SQL = "WITH " + LABELLED_LOGITS_SQL + """,
t AS (SELECT * FROM ce WHERE split = 'test' AND epoch = 10),
grid AS (SELECT DISTINCT model, a.actual, b.predicted FROM t, range(4) a(actual), range(4) b(predicted))
SELECT g.model, g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted,
       (SELECT count(*) FROM t WHERE t.model = g.model AND t.actual = g.actual AND t.predicted = g.predicted) AS n_images
FROM grid g
"""

LOSS_AND_ACCURACY_SQL = "WITH " + LABELLED_LOGITS_SQL + """
SELECT model, split, epoch, count(*) AS n_images, avg(loss) AS loss, avg(hit) AS accuracy FROM ce GROUP BY 1, 2, 3
"""

TRAINING_HISTORY_SQL = "WITH " + LABELLED_LOGITS_SQL + """
SELECT model, epoch, max(phase) AS phase,
       avg(loss) FILTER (WHERE split = 'train') AS train_loss, avg(hit) FILTER (WHERE split = 'train') AS train_acc,
       avg(loss) FILTER (WHERE split = 'val') AS val_loss, avg(hit) FILTER (WHERE split = 'val') AS val_acc
FROM ce GROUP BY 1, 2
"""

EVALUATE_IMAGE_MODELS_SQL = "WITH " + LABELLED_LOGITS_SQL + """,
t AS (SELECT * FROM ce WHERE split = 'test' AND epoch = 10),
c AS (SELECT model, count(*) AS n_images, avg(hit) AS acc,
             """ + ",\n             ".join(
    f"count(*) FILTER (WHERE actual = {k} AND predicted = {k}) AS tp{k}, count(*) FILTER (WHERE actual = {k}) AS a{k}, "
    f"count(*) FILTER (WHERE predicted = {k}) AS p{k}" for k in range(4)
) + """
      FROM t GROUP BY model),
m AS (SELECT model, n_images, round_even(acc, 4) AS accuracy,
             round_even((""" + " + ".join(f"CASE WHEN a{k} + p{k} = 0 THEN 0 ELSE 2.0 * tp{k} / (a{k} + p{k}) END" for k in range(4)) + """) / 4, 4) AS macro_f1,
             """ + ",\n             ".join(f"round_even(CASE WHEN a{k} = 0 THEN 0 ELSE tp{k} / a{k} END, 4) AS recall_{k}" for k in range(4)) + """
      FROM c)
SELECT *, row_number() OVER (ORDER BY macro_f1 DESC, CASE WHEN model = 'transfer_head' THEN 0 ELSE 1 END, model) = 1 AS is_champion
FROM m
"""

SELECT_CHECKPOINT_SQL = "WITH h AS (" + TRAINING_HISTORY_SQL + """),
b AS (SELECT * FROM h WHERE val_loss IS NOT NULL QUALIFY row_number() OVER (PARTITION BY model ORDER BY val_loss, epoch) = 1),
l AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY model ORDER BY epoch DESC) = 1)
SELECT l.model, b.epoch AS best_epoch, b.phase, b.train_loss, b.val_loss, b.val_acc, l.epoch AS last_epoch, l.val_loss AS last_val_loss
FROM l LEFT JOIN b USING (model)
"""
