"""Token counts under a byte-level pair-merging vocabulary, without producing any token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import text_parts

#: How byte-level vocabularies cut a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text with more tokens than this is over the limit.
TOKEN_LIMIT = 512
#: Words whose counts a worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next above 255."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class TokenCounter(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, specification: str):
        """``specification`` is the text of a tokenizer's JSON file."""
        super().__init__()
        spec = json.loads(specification)
        ids = spec["model"]["vocab"]
        self.first = [ids[letter] for letter in byte_letters()]
        self.rank, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank.setdefault(ids[left] << 32 | ids[right], rank)
            self.merged.append(ids[left + right])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORD_PATTERN)

    def __reduce__(self):
        return _restore, ({k: v for k, v in self.__dict__.items()},)

    def merge(self, word: bytes) -> int:
        """Symbols left when the adjacent pair of lowest rank has been merged again and again.

        The symbols are a linked list, and a heap gives the next pair, so a
        word of n bytes takes n log n steps.
        """
        symbols = [self.first[b] for b in word]
        size = left = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank, merged = self.rank, self.merged
        pairs = [
            (rank[key], i, key) for i in range(size - 1) if (key := symbols[i] << 32 | symbols[i + 1]) in rank
        ]
        heapify(pairs)
        while pairs:
            order, i, key = heappop(pairs)
            j = after[i]
            if j >= size or symbols[i] < 0 or symbols[i] << 32 | symbols[j] != key:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged[order], -1
            left -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if (key := symbols[i] << 32 | symbols[k]) in rank:
                    heappush(pairs, (rank[key], i, key))
            h = before[i]
            if h >= 0 and (key := symbols[h] << 32 | symbols[i]) in rank:
                heappush(pairs, (rank[key], h, key))
        return left

    def __missing__(self, word: str) -> int:
        count = self.merge(word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string inside it counts as that one token."""
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, self.words.findall(text)))
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(sum(map(self.__getitem__, self.words.findall(p))) for p in pieces)


def _restore(state: dict) -> TokenCounter:
    counter = TokenCounter.__new__(TokenCounter)
    counter.__dict__.update(state)
    return counter


def count_tokens(docs: DataFrame, specification: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(specification))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for part, texts in text_parts(batches):
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": pc.cast(pc.binary_length(texts), pa.int64()),
                "n_tokens": pa.array([counter.count(text) for text in texts.to_pylist()], pa.int64()),
            })

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; ``vocabulary`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), file.read())
