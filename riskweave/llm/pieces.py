"""Piece encoding and decoding of whole texts: words share the forward pass over their common prefixes."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from .texts import text_parts

#: Stands for a space inside pieces.
MARK = "▁"
#: No piece reaches across the end of such a word.
MARKED_WORD = regex.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Lengths of pieces to try after other letters.
SHORT = (2, 1)
#: Words, and pairs of pieces, that a worker remembers.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 500_000, 500_000


class PieceEncoder:
    """Encodes words of a merging vocabulary front to back.

    The last piece of each prefix is the forward state. It follows from the
    states of shorter prefixes: a piece may end a prefix if the merges leave
    it and the piece before it as they are. Distinct words are taken in sorted
    order, which walks their trie depth first, so each state is worked out
    once per branch.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        reserved = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in every if i not in reserved}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.unknown = model.unk_id()
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in every if model.is_byte(i)}
        self.spelling = [b"" if i in reserved else model.id_to_piece(i).replace(MARK, " ").encode() for i in every]
        for byte, i in self.byte_ids.items():
            self.spelling[i] = bytes([byte])
        self.code = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        #: Lengths, longest first, that pieces ending in these three letters may have.
        self.lengths: dict[str, list[int]] = {}
        for length, tail in sorted({(len(piece), piece[-3:]) for piece in self.ids if len(piece) > 2}, reverse=True):
            self.lengths.setdefault(tail, []).append(length)
        for tail in self.lengths.values():
            tail += [2, 1]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pairs": {}, "words": {}}

    def stays(self, left: str, right: str) -> bool:
        """Whether merging the letters of both pieces ends in just these two."""
        found = self.pairs.get((left, right))
        if found is None:
            parts, score = list(left + right), self.score
            while len(parts) > 2 or len(parts) == 2 and parts[0] != left:
                best, at = None, -1
                for i in range(len(parts) - 1):
                    value = score.get(parts[i] + parts[i + 1])
                    if value is not None and (best is None or value > best):
                        best, at = value, i
                if at < 0:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = parts == [left, right] and left + right not in score
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = found
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that are not known yet."""
        new = sorted(set(words).difference(self.words))
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = sorted(set(words))
        ids, lengths, known, stays, code = self.ids, self.lengths, self.pairs, self.stays, self.code
        ends, before = [""], ""
        for word in new:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del ends[shared + 1 :]
            piece = ends[-1]
            for end in range(shared + 1, len(word) + 1):
                # Just one piece fits. Most often it is the last one grown by a letter.
                piece += word[end - 1]
                if piece in ids:
                    left = ends[end - len(piece)]
                    if not left or (known[left, piece] if (left, piece) in known else stays(left, piece)):
                        ends.append(piece)
                        continue
                for length in lengths.get(word[end - 3 : end] if end > 2 else "", SHORT):
                    piece = word[end - length : end] if length <= end else ""
                    if piece in ids or length == 1:
                        left = ends[end - length]
                        if not left or (known[left, piece] if (left, piece) in known else stays(left, piece)):
                            ends.append(piece)
                            break
                else:
                    raise ValueError(f"no piece ends {word[:end]!r}")
            before, at, found = word, len(word), []
            while at:
                found.append(ends[at])
                at -= len(ends[at])
            found.reverse()
            self.words[word] = b"".join([code[piece] if piece in code else self.spelled(piece) for piece in found])

    def spelled(self, letter: str) -> bytes:
        """Ids of a letter outside the vocabulary: its bytes, or the unknown piece."""
        ids = [self.byte_ids.get(byte, self.unknown) for byte in letter.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        marked = [MARKED_WORD.findall((MARK + text).replace(" ", MARK)) if text else [] for text in texts]
        self.learn({word for words in marked for word in words})
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in marked]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space put before it."""
        spelled = b"".join(map(self.spelling.__getitem__, ids.tolist()))
        return spelled.removeprefix(b" ").decode(errors="replace")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and restored for every row of ``docs`` (doc_id, text).

    ``restored`` says whether decoding the pieces gives the text back, which
    fails only for texts that hold the mark itself. Null texts are empty and
    have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for part, texts in text_parts(batches):
            texts = texts.to_pylist()
            found = encoder.encode(texts)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_pieces": pa.array(np.diff(ends).astype(np.int64)),
                "pieces": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))),
                "restored": pa.array([encoder.decode(ids) == text for ids, text in zip(found, texts)]),
            })

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_pieces long, pieces array<int>, restored boolean"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text for every row of ``encoded`` (doc_id, pieces); null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceEncoder(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(ids or [], np.int32)) for ids in batch.column("pieces").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")


def default_model() -> str:
    """piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Pieces of every document."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), model_file or default_model())
