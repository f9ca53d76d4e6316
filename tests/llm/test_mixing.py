import re

import pytest
from pyspark.sql import functions as F

from riskweave.llm import mixing

DOCS = "doc_id long, text string, source string, size int"


def brute_targets(sizes, weights, budget, cap):
    """Clamp and reshare source by source."""
    target, left = {}, set(sizes)
    while left:
        rest = budget - sum(target.values())
        total = sum(weights[s] for s in left)
        over = {s for s in left if rest * weights[s] / total >= cap * sizes[s]}
        if not over:
            return target | {s: rest * weights[s] / total for s in left}
        target |= {s: cap * sizes[s] for s in over}
        left -= over
    return target


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, "a b c " * (i % 13), f"s{i % 5}", 1) for i in range(400)]
    rows += [(500, None, "s0", 1), (501, "", "s1", 1), (502, "x " * 5000, "s2", 1), (503, "u v", None, 1)]
    rows += [(504, "w w w", None, 1)] * 2 + [(None, "no key", "s3", 1), (505, None, "silent", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_targets_and_taken_words(odd_docs):
    rows = mixing.mix_corpus(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id] or ""))
        assert r.taken == r.copies * r["size"] and r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = brute_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= max(6, 0.02 * targets[s])


def test_reruns_agree(odd_docs):
    first = sorted(map(str, mixing.mix_corpus(odd_docs).collect()))
    assert first == sorted(map(str, mixing.mix_corpus(odd_docs.repartition(7)).collect()))


def test_mixed_rows_keep_their_columns(odd_docs):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    copies = {r.doc_id: r.copies for r in mixing.mix_corpus(odd_docs).collect() if r.doc_id != 504}
    got = {r.doc_id: r["count"] for r in mixed.where("doc_id is null or doc_id != 504").groupBy("doc_id").count().collect()}
    assert got == {k: n for k, n in copies.items() if n}


def test_empty_table(spark):
    assert mixing.mix_corpus(spark.createDataFrame([], DOCS)).count() == 0


def test_all_sources_below_cap_share_everything(spark):
    docs = spark.createDataFrame([(i, "a b", "ab"[i % 2], 0) for i in range(100)], DOCS)
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    assert {r.copies for r in mixing.mix_sources(sized, weights, share=5.0).collect()} == {2}
