import os
import random

import pytest
from tokenizers import Tokenizer

from riskweave.llm import tokens

#: Made-up texts with the cases that split rules and merges treat apart.
ODD = [
    "", " ", "\n\n  x", "it's we'LL they're  'tis", "a" * 5000, "<|endoftext|>", "x<|endoftext|> y<|endoftext|>",
    "<|endoftext|", "naïve ÇA façade\u00a0\u2003x", "日本語 テスト ☃☃", "\x1c\x1d \x85\u200b\t\tz", "1234567 89²½", "e\u0301 \ufeff!?",
    "tab\tnew\r\nline   end   ", "ab" * 3000 + " " * 700, "Ⅷ ʼs 's'd",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, path, data_dir):
    rng = random.Random(4)
    odd = ODD + ["".join(rng.choices(" \n'st.aé1≈\u3000", k=rng.randint(1, 60))) for _ in range(300)]
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = odd + [t or "" for t in real]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        rows = {r.doc_id: r for r in tokens.count_tokens(docs, file.read()).collect()}
    library = Tokenizer.from_file(path)
    for i, found in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert rows[i].n_tokens == len(found.ids), texts[i][:80]
        assert rows[i].n_bytes == len(texts[i].encode()) and rows[i].over_limit == (len(found.ids) > 512)
    assert (rows[None].n_bytes, rows[None].n_tokens, rows[None].over_limit) == (0, 0, False)
