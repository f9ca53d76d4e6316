"""Packing of tokenised documents into sequences of equal length by best fit, longest pieces first."""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ranking import bucketed_row_number
from riskweave.session import stored

from .texts import text_parts
from .tokens import WORD_PATTERN, byte_letters

#: Tokens of a sequence, and the token put after every document.
SEQUENCE_TOKENS, LAST_TOKEN = 2048, 0
#: Pieces of one length that are ranked together in a task.
RANKED_ROWS = 8192
#: Bits of a rank in a key that puts the length before it.
RANK_BITS = 44


def byte_encoder(specification: str) -> tiktoken.Encoding:
    """An encoder for the byte-level vocabulary in the text of a tokenizer's JSON file."""
    spec = json.loads(specification)
    byte = {letter: value for value, letter in enumerate(byte_letters())}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ids = {word: i for word, i in spec["model"]["vocab"].items() if word not in special}
    made = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in spec["model"]["merges"]]
    if made != sorted(made):
        raise ValueError("the vocabulary does not number its words in merging order")
    ranks = {bytes(byte[letter] for letter in word): i for word, i in ids.items()}
    return tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, specification: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids: every row of ``docs`` (doc_id, text) as tokens, cut if too long.

    A document's tokens are those of its text and LAST_TOKEN; a null text is
    empty. With more than ``longest`` they are cut so that only the first piece
    is shorter. ``ids`` holds little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(byte_encoder(specification))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for part, texts in text_parts(batches):
            row, piece, start, ids = [], [], [], []
            for i, text in enumerate(texts.to_pylist()):
                found = np.append(encoder.encode_to_numpy(text, allowed_special="all"), LAST_TOKEN).astype("<u4")
                cuts = [0, *range(len(found) % longest or longest, len(found), longest)]
                row += [i] * len(cuts)
                piece += range(len(cuts))
                start += cuts
                ids += [found[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(found)])]
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go that number ``counts`` by length, as rows of moves.

    Pieces of one length are alike, and so are sequences with equal gaps, so
    whole runs of them are matched. From the longest pieces down, a run takes
    its successor among the gaps, the smallest that it fits into; lower ranks go
    first, the rest take the next gap, and what is left of the gaps is sorted in
    again. Only pieces that fit nowhere open new sequences.

    A move is (length, first rank, first sequence, pieces for each sequence,
    offset). The number of moves depends on the capacity, not on the pieces.
    """
    moves, opened = [], 0
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # gap: first sequence and number of sequences
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                gaps.append(capacity)
                runs[capacity] = [(opened, new)]
                opened += new
            gap = gaps[at]
            first, size = runs[gap].pop()
            each = min(gap // length, left)
            taken = min(size, left // each)
            if taken < size:
                runs[gap].append((first + taken, size - taken))
            if not runs[gap]:
                del runs[gap], gaps[at]
            moves.append((length, rank, first, each, capacity - gap))
            rank, left = rank + taken * each, left - taken * each
            rest = gap - each * length
            if rest:
                if rest not in runs:
                    insort(gaps, rest)
                runs.setdefault(rest, []).append((first, taken))
    return np.array(moves, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of ``pieces`` with the sequence_id and offset at which each stands.

    ``length`` is 1 to ``capacity``; other columns are passed on. Sequences have
    no gaps before their end and no two rows overlap, repeated rows included.
    An empty table gives no sequences. Rows are ranked among those of their
    length in bounded groups; only the number of rows of each length reaches
    the driver.
    """
    table = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in table.groupBy("length").count().collect()}
    moves = best_fit(counts, capacity)
    moves = moves[np.lexsort((moves[:, 1], moves[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(moves)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, firsts, each, offsets = shared.value.T
        key = (length.to_numpy() << RANK_BITS) + rank.to_numpy()
        at = np.searchsorted((lengths << RANK_BITS) + ranks, key, side="right") - 1
        done, within = np.divmod(rank.to_numpy() - ranks[at], each[at])
        return pd.DataFrame({"sequence_id": firsts[at] + done, "offset": offsets[at] + within * lengths[at]})

    row = F.struct("_metadata.file_name", "_metadata.row_index")  # tells repeated rows apart
    drawn = table.select(
        F.struct("*").alias("_piece"), F.col("length").alias("_length"), row.alias("_row"),
        (F.pmod(F.xxhash64(row), F.lit(1 << 52)) / F.lit(1 << 52)).alias("_draw"),
    )
    ranked = bucketed_row_number(drawn, ["_length"], ["_draw", "_row"], "_rank", uniform=True, rows_per_bucket=RANKED_ROWS)
    return ranked.withColumn("_place", place("_length", "_rank")).select("_piece.*", "_place.*")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids, one row for each sequence of ``packed`` (sequence_id, offset, ids)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most a sequence's tokens
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in a packed corpus, with a checksum of each piece's ids.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        pieces = token_pieces(spark.read.parquet(f"{root}/documents.parquet"), file.read())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
