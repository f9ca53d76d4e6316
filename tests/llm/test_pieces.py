import random

import pytest
import sentencepiece

from riskweave.llm import pieces

#: Made-up texts with runs of spaces, letters outside the vocabulary, marks and control strings.
ODD = [
    "", " ", "   ", "a", " a  b   c    d", "tab\tand\nline\r\n", "<s></s><unk><0x41>", "aaaaaaaaaaaaaaa", "ab" * 2000,
    "naïve ÇA façade", "日本語テスト ☃☃ 𓀀", "▁x ▁", "x\0y", "!!!???...", "1234567890 12 123", " " * 333, "ſpecial ﬁ ½",
]


def test_ids_equal_the_library(spark, data_dir):
    rng = random.Random(9)
    odd = ODD + ["".join(rng.choices("  etaoinsh.,1é\n", k=rng.randint(1, 50))) for _ in range(400)]
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = odd + [t or "" for t in real]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").repartition(3)
    encoded = pieces.encode_documents(docs, pieces.default_model())
    rows = {r.doc_id: r for r in encoded.collect()}
    assert len(rows) == len(texts) + 1 and rows[None].pieces == []
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for i, ids in enumerate(library.encode(texts)):
        assert rows[i].pieces == ids and rows[i].n_pieces == len(ids), texts[i][:80]
        assert rows[i].restored == (pieces.MARK not in texts[i])
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, pieces.default_model()).collect()}
    assert all(decoded[i] == text.replace(pieces.MARK, " ") for i, text in enumerate(texts))


def test_words_share_forward_states():
    encoder = pieces.PieceEncoder(pieces.default_model())
    seen = []
    stays = encoder.stays
    encoder.stays = lambda left, right: seen.append((left, right)) or stays(left, right)
    encoder.learn(["▁internationally"])
    alone = len(seen)
    encoder.learn(["▁internationalle", "▁internationalla"])
    assert len(seen) - alone < 1.5 * alone


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_documents(docs, pieces.default_model()).count() == 0


def test_missing_model():
    with pytest.raises(RuntimeError):
        pieces.PieceEncoder("/nowhere/at/all.model")
