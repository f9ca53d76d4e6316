import hashlib
import random

import pytest

from riskweave.llm import suffix_dedup


def brute(rows):
    """Remove bytes by looking up every string of 100 bytes in document order."""
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented texts: common passages, exact copies, repeats within a text, edges one byte short, and odd cases."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeoknté", k=rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(60), text(25), "p" * 99, "q" * 100, "\0" * 150]
    made = [None, "", "short", "s" * 99, "s" * 100, "s" * 101, "ab" * 6000, "x\0" * 80, "é" * 120]
    for i in range(160):
        made.append(text(rng.randint(0, 60)) + rng.choice(passages) + text(rng.randint(0, 40)) + passages[0][: rng.randint(80, 140)])
        if i % 5 == 0:
            made += [made[-1], made[-1] + "!"]
    return [*zip(rng.sample(range(-100, 9000), len(made)), made)]


@pytest.mark.parametrize("common", [50_000, 20])
def test_removal_equals_brute_force(spark, rows, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    table = [*rows, rows[20], (None, rows[20][1]), (None, rows[20][1])]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(6)
    found = suffix_dedup.removed_repeats(docs).collect()
    assert len(found) == len(table)
    expected = brute(rows)
    for r in found:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id]


def test_short_periodic_passages_lose_their_repeats_at_any_offset(spark):
    """Made-up texts: passages of 101 to 168 bytes found nowhere else, each text with one at all 128 offsets."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    lengths = [101 + 37 * i % 68 for i in range(128)]
    texts = ["".join(chr(i) * n + letters(257 - n) for i, n in enumerate(lengths))]
    for n in (110, 125, 140, 155, 168):
        texts.append("".join((letters(n - 100) * n)[:n] + letters(257 - n) for _ in range(128)))
    rows = [*enumerate(texts)]
    found = suffix_dedup.removed_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute(rows)


def test_levels_merge_geometrically():
    levels = suffix_dedup.SuffixLevels()
    import numpy as np

    for i in range(16):
        strings = np.array([f"{i:02}{j:098}".encode() for j in range(50)], "S100")
        levels.add(strings, np.stack([np.full(50, i), np.arange(50)], axis=1))
        assert len(levels.levels) <= 5
    assert not len(levels.finish())


def test_documents_keep_their_columns(spark, rows):
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, covered string")
    kept = suffix_dedup.unrepeated_documents(docs)
    assert kept.columns == docs.columns
    expected, before = brute(rows), dict(rows)
    got = {r.doc_id: r.text for r in kept.collect()}
    assert set(got) == {i for i, (size, gone, _, _) in expected.items() if not gone or size > gone}
    assert all(got[i] == before[i] for i in got if not expected[i][1])
    assert suffix_dedup.unrepeated_documents(docs.limit(0)).count() == 0
