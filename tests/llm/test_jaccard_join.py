import random
import re

import pytest

from riskweave.llm import jaccard_join


def brute_sets(texts):
    sets = []
    for text in texts:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lowered)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return sets


def brute_components(ids, sets):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x in range(len(ids)):
        for y in range(x):
            common = len(sets[x] & sets[y])
            if common and 100 * common >= 75 * len(sets[x] | sets[y]):
                a, b = sorted((find(ids[x]), find(ids[y])))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: edited copies in chains, hot near-copies, a common passage, and odd cases."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    made = [None, "", " \n", "One", "one", "a b c", "A  b\tc", "a b d", "a b c d e", "x " * 3000, "  é É"]
    base = rng.choices(words, k=120)
    for i in range(150):
        text = rng.choices(words, k=rng.randint(5, 60)) + passage * (i % 3 == 0)
        made.append(" ".join(text))
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(120)] = rng.choice(words)
        made.append(" ".join(copy))
        chain = list(text)
        for _ in range(4):
            chain.insert(rng.randrange(len(chain) + 1), rng.choice(words))
            made.append(" ".join(chain))
    return made + made[12:15] * 2


@pytest.mark.parametrize("block", [1024, 40])
def test_components_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", block * 4)  # in the second case common shingles are spread
    ids = random.Random(block).sample(range(-50, 5000), len(texts))
    rows = [*zip(ids, texts, ids), (None, "a b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int").repartition(5)
    sets = brute_sets(texts)
    expected = brute_components(ids, sets)
    found = jaccard_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(s), expected[i]) for i, s in zip(ids, sets)}


def test_distinct_documents_keep_rows_and_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    expected = brute_components(range(len(texts)), brute_sets(texts))
    kept = jaccard_join.distinct_documents(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert jaccard_join.distinct_documents(docs.limit(0)).count() == 0


def test_connected_groups_need_no_further_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 50)
    labels = spark.createDataFrame([(i, 0) for i in range(990)], "id long, component_id long")
    for apart in (0, 10):  # documents that no link has reached yet
        n = 990 + apart
        member = spark.createDataFrame([(7, i, n) for i in range(n)], "leader long, doc_id long, n long")
        blocks = jaccard_join.unsettled_blocks(member, labels).collect()
        # Each settled document is placed once, beside the block of open ones, which joins all 20 settled blocks and itself.
        assert len(blocks) == (990 + 10 * 21 if apart else 0)
        assert all(row.second == 20 for row in blocks)
