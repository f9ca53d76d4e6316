"""Embedding head: held-out rows are exactly the stratified fifth, predictions come from training labels."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.plans import vectors


def test_embedding_head_laws(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = vectors.embedding_rows(spark, root)
    out = vectors.fit_embedding_head(spark, root).collect()
    held = {r["vec_id"] for r in rows.where("split = 'test'").select("vec_id").collect()}
    assert {r["vec_id"] for r in out} == held and len(out) == len(held)
    train_labels = {r["label"] for r in rows.where("split = 'train'").select("label").distinct().collect()}
    assert all(r["predicted"] in train_labels and 0 <= r["probability"] <= 1 for r in out)
    per_label = rows.groupBy("label").agg(F.count_if(F.col("split") == "test").alias("t"), F.count(F.lit(1)).alias("n"))
    assert all(abs(r["t"] - 0.2 * r["n"]) < 1 for r in per_label.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accuracy_reaches_the_largest_share(spark, data_dir, scratch_dir, folder):
    rows = vectors.run_fit_embedding_head(spark, os.path.join(data_dir, folder), f"{scratch_dir}/head").collect()
    right = sum(r["label"] == r["predicted"] for r in rows)
    assert right >= max(Counter(r["label"] for r in rows).values())
