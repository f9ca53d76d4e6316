"""Held-out accuracy of the text classifiers on small invented corpora with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import language, quality, trees

DOCS = "doc_id long, text string, lang string, score string"
ODD = [(9001, None, "xx", "s"), (9002, "", None, "s"), (9003, "12 34 !!", "yy", "s"), (9004, "kal mor " * 20000, "xx", None)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented words of two languages; every third text is shouted and counts as bad."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(700):
        lang, syllables = (("xx", "kal mor tin sa ve"), ("yy", "zhu öpp qua lli nø"))[i % 2]
        words = ["".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(rng.randint(20, 80))]
        bad = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), lang, "s"))
        labels.append((i, int(not bad)))
    labels += [(9001, None), (5, 1), (99999, 0)]
    return (
        spark.createDataFrame(rows + ODD + rows[:2], DOCS).repartition(4),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = trees.fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == (y[3000:] == 1)).mean() > 0.97


@pytest.mark.parametrize("y", [[], [1.0, 1.0, 1.0]])
def test_trees_without_two_classes_give_the_share(y):
    model = trees.fit_trees(np.zeros((len(y), 2)), np.array(y))
    assert model.score(np.zeros((2, 2))) == pytest.approx([(sum(y) + 1) / (len(y) + 2)] * 2)


def test_quality_on_held_out_documents(corpus):
    docs, labels = corpus
    model = quality.fit_quality(docs, labels)
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = {r.doc_id for r in docs.where(quality.held_out(F.col("doc_id"))).collect()}
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 != 0) for r in rows if r.doc_id in held and r.doc_id < 9000]) > 0.97
    kept = quality.good_documents(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.score >= 0.3)


def test_language_on_held_out_documents(corpus):
    docs, _ = corpus
    model = language.fit_language(docs)
    assert model.langs == ("xx", "yy")
    rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in (9001, 9002, 9003, 9004)] == ["und", "und", "und", "xx"]
    assert np.mean([r.lang_pred == ("xx", "yy")[i % 2] for i, r in rows.items() if i < 9000]) > 0.99


def test_empty_tables(spark, corpus):
    docs, labels = corpus[0].limit(0), corpus[1].limit(0)
    assert quality.good_documents(docs, labels).count() == 0
    assert language.identify_languages(docs, language.fit_language(docs)).count() == 0
    scored = quality.score_quality(corpus[0], quality.fit_quality(corpus[0], labels))
    assert {r.score for r in scored.select("score").distinct().collect()} == {0.5}
