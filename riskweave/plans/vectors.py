"""Classifier heads over labelled vector tables (frozen embeddings).

The head is MLlib's multinomial logistic regression on the vector's
elements; the split is the stratified, seeded 80/20 split used for the
cohort, so held-out rows never influence the fit.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import stratified_split
from ..sources.tables import read_embeddings

SEED = 42


def embedding_rows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """(vec_id, label, features, split) for every row with an embedding and a label."""
    emb = read_embeddings(spark, root).where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    rows = emb.select("vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    return stratified_split(rows, seed, 0.2, key="vec_id", label="label")


# L2 strengths tried by cross-validation on the training rows; the largest is close to the
# class shares alone, chosen when the vectors carry no signal the folds can confirm.
REG_GRID = (0.001, 0.01, 0.1, 1.0, 100.0)
CV_FOLDS = 3


def fit_head(train: DataFrame, max_iter: int = 200, seed: int = SEED):
    """Multinomial logistic regression on the vector elements.

    Its L2 strength is the largest whose cross-validated accuracy over the
    training rows lies within one standard error of the best.
    """
    head = LogisticRegression(family="multinomial", featuresCol="features", labelCol="label", maxIter=max_iter)
    grid = ParamGridBuilder().addGrid(head.regParam, list(REG_GRID)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    cv = CrossValidator(estimator=head, estimatorParamMaps=grid, evaluator=evaluator, numFolds=CV_FOLDS,
                        seed=seed, parallelism=len(REG_GRID))
    tried = cv.fit(train)
    best = max(range(len(REG_GRID)), key=lambda i: tried.avgMetrics[i])
    least = tried.avgMetrics[best] - tried.stdMetrics[best] / CV_FOLDS**0.5
    strength = max(reg for reg, accuracy in zip(REG_GRID, tried.avgMetrics) if accuracy >= least)
    return head.copy({head.regParam: strength}).fit(train)


def predict_head(model, rows: DataFrame) -> DataFrame:
    """(vec_id, label, predicted, probability of the predicted label)."""
    out = model.transform(rows).withColumn("__p", vector_to_array("probability"))
    return out.select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"),
                      F.array_max("__p").alias("probability"))


def fit_embedding_head(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Held-out rows of the embedding table predicted by a softmax head fitted on the rest."""
    rows = embedding_rows(spark, root, seed)
    model = fit_head(rows.where("split = 'train'"), seed=seed)
    return predict_head(model, rows.where("split = 'test'"))


def run_fit_embedding_head(spark: SparkSession, root: str, model_path: str, seed: int = SEED) -> DataFrame:
    """Fit, save the head to ``model_path`` and return the held-out predictions."""
    rows = embedding_rows(spark, root, seed)
    model = fit_head(rows.where("split = 'train'"), seed=seed)
    model.write().overwrite().save(model_path)
    return predict_head(model, rows.where("split = 'test'"))
