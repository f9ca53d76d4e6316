"""Language identification: averaged embeddings of hashed letter groups under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import flat_bytes, held_out, in_draw_order, text_parts

#: Documents that a model is fitted on, at most.
TRAINING_ROWS = 6_000
#: Hash slots for each length of letter group.
SLOTS = 1 << 16
#: Bytes in a letter group.
GROUP_BYTES = (2, 3)
UNDETERMINED = "und"


def group_slots(flat: np.ndarray, length: int) -> np.ndarray:
    """Slot of the letter group that starts at each byte; the last ``length - 1`` bytes start none."""
    if len(flat) < length:
        return np.zeros(0, np.int64)
    code = np.zeros(len(flat) - length + 1, np.uint32)
    for i in range(length):
        code = (code << np.uint32(8)) | flat[i : len(flat) - length + 1 + i]
    if length > 2:
        code = (code * np.uint32(2654435761)) >> np.uint32(16)
    return code.astype(np.int64) + GROUP_BYTES.index(length) * SLOTS


@dataclass(frozen=True)
class LanguageModel:
    """Weights per slot and language, folded from embeddings and softmax layer; one temperature for calibration."""

    langs: tuple[str, ...]
    weights: np.ndarray  # (slots, langs)
    bias: np.ndarray
    temperature: float
    reject_below: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability, and whether the probability clears the rejection level, for each text."""
        flat, bounds = flat_bytes(pc.utf8_lower(texts))
        sums = np.zeros((len(texts), len(self.langs)))
        groups = np.zeros(len(texts))
        for length in GROUP_BYTES:
            counts = np.maximum(np.diff(bounds) - length + 1, 0)
            groups += counts
            slots = group_slots(flat, length)
            running = np.zeros((len(slots) + 1, 1))
            starts = np.minimum(bounds[:-1], len(slots))
            for lang in range(len(self.langs)):
                running = np.concatenate([[0.0], np.cumsum(self.weights[:, lang][slots])])
                sums[:, lang] += np.where(counts > 0, running[np.minimum(starts + counts, len(slots))] - running[starts], 0)
        logits = (sums / np.maximum(groups, 1)[:, None] + self.bias) / self.temperature
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        best = chance.argmax(axis=1)
        found = [self.langs[i] if has else UNDETERMINED for i, has in zip(best, letters)]
        score = np.where(letters, chance[np.arange(len(best)), best], 0.0)
        return found, score, letters & (score >= self.reject_below)


def fit_softmax(
    bags: list[tuple[np.ndarray, np.ndarray]], lang_of: np.ndarray, langs: tuple[str, ...], width: int = 16,
    epochs: int = 12, rate: float = 4.0, seed: int = 5,
) -> LanguageModel:
    """Train embeddings and softmax layer by stochastic gradient descent over documents.

    ``bags`` holds each document's distinct slots and their shares. A fifth of
    the documents is kept from training to set the temperature, and the
    rejection level: the smallest score above which 98% of them are right.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (SLOTS * len(GROUP_BYTES), width))
    layer, bias = rng.normal(0, 0.1, (width, len(langs))), np.zeros(len(langs))
    order = rng.permutation(len(bags))
    tuning, training = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for doc in rng.permutation(training):
            slots, share = bags[doc]
            mean = share @ table[slots]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[lang_of[doc]] -= 1
            pull = layer @ error
            layer -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            table[slots] -= step * share[:, None] * pull
    weights = table @ layer
    if not len(tuning):
        return LanguageModel(langs, weights, bias, 1.0, 0.0)
    logits = np.array([bags[doc][1] @ weights[bags[doc][0]] for doc in tuning]) + bias
    truth, rows = lang_of[tuning], np.arange(len(tuning))

    def chances(t: float) -> np.ndarray:
        e = np.exp((logits - logits.max(axis=1, keepdims=True)) / t)
        return e / e.sum(axis=1, keepdims=True)

    temperature = min(np.geomspace(0.1, 10, 41), key=lambda t: -np.log(chances(t)[rows, truth] + 1e-12).mean())
    found = chances(temperature)
    top, right = found.max(axis=1), found.argmax(axis=1) == truth
    falling = np.argsort(-top, kind="stable")
    precise = np.cumsum(right[falling]) / (rows + 1) >= 0.98
    level = float(top[falling][precise.nonzero()[0][-1]]) if precise.any() else 1.0
    return LanguageModel(langs, weights, bias, float(temperature), level)


def fit_language(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on a bounded sample of documents with a language, outside the held-out fifth."""
    key = F.col("doc_id")
    sample = (
        docs.where(F.col("lang").isNotNull() & key.isNotNull() & ~held_out(key)).select("doc_id")
        .orderBy(in_draw_order(key), "doc_id").limit(max_rows).distinct()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            flat, bounds = flat_bytes(pc.utf8_lower(texts))
            slots, shares = [], []
            for start, end in zip(bounds, bounds[1:]):
                found = np.concatenate([group_slots(flat[start:end], n) for n in GROUP_BYTES])
                slot, times = np.unique(found, return_counts=True)
                slots.append(slot.astype(np.int32).tobytes())
                shares.append((times / max(1, len(found))).astype(np.float32).tobytes())
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "lang": part.column("lang"), "slots": pa.array(slots, pa.binary()),
                "shares": pa.array(shares, pa.binary()),
            })

    rows = (
        docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id")
        .mapInArrow(count, "doc_id long, lang string, slots binary, shares binary")
        .dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    )
    rows = [r for r in rows if len(r.slots)]
    langs = tuple(sorted({r.lang for r in rows}))
    if not langs:
        return LanguageModel((UNDETERMINED,), np.zeros((SLOTS * len(GROUP_BYTES), 1)), np.zeros(1), 1.0, 1.0)
    bags = [(np.frombuffer(r.slots, np.int32), np.frombuffer(r.shares, np.float32).astype(np.float64)) for r in rows]
    return fit_softmax(bags, np.array([langs.index(r.lang) for r in rows]), langs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and reliable for every row.

    ``und`` with score 0 where the text is null or has no letter. ``reliable``
    is false below the score at which the model's answers stop being 98%
    right on documents kept from training.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            lang, score, reliable = shared.value.predict(texts)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score),
                "reliable": pa.array(reliable),
            })

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, reliable boolean"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify_languages(docs, fit_language(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable"
    )
