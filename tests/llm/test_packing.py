import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def brute_best_fit(lengths, capacity):
    """Sequences that best fit needs when it places one piece at a time, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    return len(gaps)


def check_no_overlap(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("seed", range(4))
def test_packs_as_well_as_one_by_one(spark, monkeypatch, seed):
    monkeypatch.setattr(packing, "RANKED_ROWS", 50)
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(400)] + [capacity // 3] * 150
    table = spark.createDataFrame([(i % 90, n) for i, n in enumerate(lengths)], "sequence long, length long")
    rows = packing.pack_pieces(table, capacity).collect()
    assert sorted((r.sequence, r.length) for r in rows) == sorted((i % 90, n) for i, n in enumerate(lengths))
    assert check_no_overlap(rows, capacity) == brute_best_fit(lengths, capacity)


def test_moves_do_not_grow_with_the_pieces():
    rng = np.random.default_rng(1)
    counts = dict(enumerate(rng.integers(1, 1000, 2048).tolist(), 1))
    many = {n: 10**6 * c for n, c in counts.items()}
    assert len(packing.best_fit(many, 2048)) < 1.2 * len(packing.best_fit(counts, 2048)) < 50_000


def test_tokens_come_back_from_the_sequences(spark, path, data_dir):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    # Made-up texts: empty, odd white space, a special token's string, and one far longer than a sequence.
    texts = ["", None, " \n\n x  ", "a<|endoftext|> b", "naïve 日本語  x", "ab" * 30_000 + " " * 9000, *real]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (7, "again"), (7, "again")], "doc_id long, text string")
    docs = docs.withColumn("length", F.lit("clash")).withColumn("ids", F.lit(1))
    with open(path, encoding="utf-8") as file:
        pieces = packing.token_pieces(docs.repartition(3), file.read())
    packed = packing.pack_pieces(pieces).cache()
    rows = packed.collect()
    check_no_overlap(rows, 2048)
    assert sum(r.doc_id is None for r in rows) == 1 and sum(r.doc_id == 7 for r in rows) >= 3
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.packed_sequences(packed).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        if i == 7:
            continue
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert all(r.length == 2048 for r in parts[1:]) and [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        ids = np.concatenate([sequences[r.sequence_id][r.offset : r.offset + r.length] for r in parts])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert len(parts) == math.ceil(len(ids) / 2048)
    packed.unpersist()


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        assert packing.pack_pieces(packing.token_pieces(docs, file.read())).count() == 0
