"""Exact removal of long repeated strings with suffix arrays kept in a logarithmic family of levels."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import stored

from .components import sized
from .shingles import mix
from .texts import flat_bytes, text_parts
from .vectors import runs

#: A string of this many bytes that also starts earlier is a repeat.
MATCH_BYTES = 100
#: Every such string holds this many short strings of GRAM_BYTES; the one of least hash is its anchor.
GRAM_BYTES = 32
GRAMS = MATCH_BYTES - GRAM_BYTES + 1
#: Anchors looked up in one task, suffixes indexed in one task, and suffixes in a new level.
BUCKET_ANCHORS, BUCKET_SUFFIXES, BATCH_SUFFIXES = 1_000_000, 300_000, 80_000
#: Starts in one stretch at most, and occurrences from which an anchor's suffixes are spread over tasks.
STRETCH, COMMON = 4096, 50_000

ANCHOR = np.dtype([("key", np.uint64), ("doc_id", np.int64), ("start", np.int64), ("span", np.int32), ("known", np.int32)])


def gram_hashes(flat: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each position, by joining hashes of shorter strings."""
    hashes = mix(flat.astype(np.uint64) + np.uint64(1))
    done = 1
    while done < length:
        step = min(done, length - done)
        hashes = mix(hashes[: max(0, len(hashes) - step)] * np.uint64(2 * done + 0x9E3779B1) + hashes[step:])
        done += step
    return hashes


def least_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Least of the ``length`` values that start at each position."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
        done += step
    return values


def anchored_stretches(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starting positions whose MATCH_BYTES long strings have the same anchor.

    Returns the anchors' hashes, the texts' rows, the first starts, the
    numbers of starts, and whether the anchor stands in the run more than
    once, as in text that repeats itself. Equal strings have equal anchors,
    wherever they stand.
    """
    low = np.uint64(127)
    hashes = gram_hashes(flat, GRAM_BYTES) & ~low
    # The low bits tell equal strings in one window apart. Numbered upwards and downwards, two different ones are least
    # wherever a window holds the anchor more than once.
    number = np.arange(len(hashes)).astype(np.uint64) & low
    least = least_in_windows(hashes | number, GRAMS)
    several = least ^ least_in_windows(hashes | number ^ low, GRAMS) != low
    lengths = np.maximum(np.diff(bounds) - MATCH_BYTES + 1, 0)
    row = np.repeat(np.arange(len(lengths)), lengths)
    start = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = start + bounds[row]
    keys, several = least[at], several[at]
    anchors = np.cumsum(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys = keys >> np.uint64(7)
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]) | (start[1:] % STRETCH == 0)
    first = np.flatnonzero(first)
    last = np.append(first[1:], len(keys)) - 1
    again = (anchors[last] > anchors[first]) | np.logical_or.reduceat(several, first)
    return keys[first], row[first], start[first], last - first + 1, again


def repeated_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """key, doc_id, start and span of the stretches whose anchor stands at two places or more.

    An anchor that repeats within a task's texts is known to; one of its places then stands for all of them when
    anchors are counted over the corpus, so a common one stays small.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            keys, row, start, span, again = anchored_stretches(*flat_bytes(texts))
            if not len(keys):
                continue
            rows = np.zeros(len(keys), ANCHOR)
            rows["key"], rows["start"], rows["span"] = keys, start, span
            rows["doc_id"] = part.column("doc_id").to_numpy()[row]
            _, first, group, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            repeated = (times[group] > 1) | again
            known = rows[repeated]
            asking = rows[first]
            asking["known"] = repeated[first]
            bucket = np.concatenate([(asking["key"] % np.uint64(buckets)).astype(np.int64), -1 - known["doc_id"] % buckets])
            order = np.argsort(bucket, kind="stable")
            values, starts = np.unique(bucket[order], return_index=True)
            packed = np.split(np.concatenate([asking, known])[order], starts[1:])
            yield pa.record_batch({
                "bucket": pa.array(values), "rows": pa.array([p.tobytes() for p in packed], pa.binary()),
            })

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket,), group in runs(batches, 1):
            rows = np.concatenate([np.frombuffer(blob, ANCHOR) for blob in group["rows"].to_pylist()])
            if bucket >= 0:
                _, at, times = np.unique(rows["key"], return_inverse=True, return_counts=True)
                rows = rows[(times[at] > 1) & (rows["known"] == 0)]
            yield pa.record_batch({
                "key": pa.array(rows["key"].view(np.int64) if len(rows) else np.zeros(0, np.int64)),
                **{name: pa.array(np.ascontiguousarray(rows[name])) for name in ("doc_id", "start", "span")},
            })

    return (
        docs.select("doc_id", "text").mapInArrow(anchors, "bucket long, rows binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(repeated, "key long, doc_id long, start long, span int")
    )


class SuffixLevels:
    """Suffix arrays of doubling size over the strings seen so far, each string with its earliest place.

    A new batch gets a suffix array of its own. While the last level is no
    larger it is scanned side by side with the batch, repeats are noted, and
    the two become one level.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeats: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray, places: np.ndarray) -> None:
        """Index strings of MATCH_BYTES with their places, rows of doc_id and start."""
        level = self.joined(suffixes, places)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self.merged(self.levels.pop(), level)
        self.levels.append(level)

    def finish(self) -> np.ndarray:
        """Scan the remaining levels against each other and return the places of all repeats."""
        while len(self.levels) > 1:
            self.levels.append(self.merged(self.levels.pop(), self.levels.pop()))
        return np.concatenate(self.repeats) if self.repeats else np.zeros((0, 2), np.int64)

    def merged(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return self.joined(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))

    def joined(self, suffixes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A stable sort merges runs that are sorted already in linear time.
        order = np.argsort(suffixes, kind="stable")
        suffixes, places = suffixes[order], places[order]
        first = np.ones(len(suffixes), bool)
        first[1:] = suffixes[1:] != suffixes[:-1]
        if first.all():
            return suffixes, places
        group = np.cumsum(first) - 1
        order = np.lexsort((places[:, 1], places[:, 0], group))  # the order of groups stays
        places = places[order]
        earliest = places[first]
        self.repeats.append(places[(places != earliest[group]).any(axis=1)])
        return suffixes[first], earliest


def indexed_repeats(texts: DataFrame, common: list[int], buckets: int) -> DataFrame:
    """doc_id, start and end of stretches covered by repeats, from doc_id, text and stretches (start, span, key)."""
    spread = np.array(sorted(common), np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            seen: dict[tuple[int, bytes], tuple[int, int]] = {}
            repeats = []
            for doc_id, text, found in zip(part.column("doc_id").to_pylist(), texts.to_pylist(), part.column("stretches")):
                raw = text.encode()
                start_of, span_of, key_of = (found.values.field(i).to_numpy() for i in range(3))
                wide = np.isin(key_of, spread) if len(spread) else np.zeros(len(key_of), bool)
                stretches = [*zip(start_of[~wide].tolist(), span_of[~wide].tolist(), (key_of[~wide] % buckets).tolist())]
                for start, span in zip(start_of[wide].tolist(), span_of[wide].tolist()):
                    hashes = gram_hashes(np.frombuffer(raw[start : start + span + MATCH_BYTES - 1], np.uint8), MATCH_BYTES)
                    stretches += [(start + i, 1, int(h % np.uint64(buckets))) for i, h in enumerate(hashes)]
                for start, span, b in stretches:
                    string, place = raw[start : start + span + MATCH_BYTES - 1], (doc_id, start)
                    other = seen.setdefault((b, string), place)
                    if other == place:
                        continue
                    later = max(place, other)  # of two equal stretches the later is a repeat throughout
                    seen[b, string] = min(place, other)
                    repeats.append((*later, later[1] + span))
            ids, start, end = joined_stretches(np.array(repeats, np.int64).reshape(-1, 3))
            yield stretch_rows(-1 - ids % buckets, ids, start, end - start, pa.nulls(len(ids), pa.binary()))
            strings = [string for _, string in seen]
            places = np.array([*seen.values()], np.int64).reshape(-1, 2)
            spans = np.array([len(string) for string in strings], np.int64) - MATCH_BYTES + 1
            yield stretch_rows(np.array([b for b, _ in seen], np.int64), *places.T, spans, pa.array(strings, pa.binary()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket,), group in runs(batches, 1):
            ids, start, span = (group[name].to_numpy() for name in ("doc_id", "start", "span"))
            if bucket < 0:
                yield stretches_of(ids, start, start + span + MATCH_BYTES - 1)
                continue
            strings, levels = group["string"].to_pylist(), SuffixLevels()
            batch = np.cumsum(span) // BATCH_SUFFIXES
            for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(batch)) + 1):
                flat = np.frombuffer(b"".join(strings[i] for i in rows), np.uint8)
                offset = np.arange(span[rows].sum()) - np.repeat(np.cumsum(span[rows]) - span[rows], span[rows])
                lengths = span[rows] + MATCH_BYTES - 1
                at = np.repeat(np.cumsum(lengths) - lengths, span[rows]) + offset
                windows = np.lib.stride_tricks.sliding_window_view(flat, MATCH_BYTES)[at]
                places = np.stack([np.repeat(ids[rows], span[rows]), np.repeat(start[rows], span[rows]) + offset], axis=1)
                levels.add(windows.view(f"S{MATCH_BYTES}").ravel(), places)
            places = levels.finish()
            ids, start, end = joined_stretches(np.column_stack([places, places[:, 1] + 1]))
            yield stretches_of(ids, start, end + MATCH_BYTES - 1)

    return (
        texts.mapInArrow(cut, "bucket long, doc_id long, start long, span long, string binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(search, "doc_id long, start long, end long")
    )


def joined_stretches(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, start and end of rows (doc_id, start, end), those that touch or overlap as one."""
    if not len(rows):
        return (np.zeros(0, np.int64),) * 3
    ids, start, end = rows[np.lexsort((rows[:, 1], rows[:, 0]))].T
    change = np.append(True, ids[1:] != ids[:-1])
    # The furthest end so far within each document; documents are kept apart by a large step.
    step = np.cumsum(change) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + step)
    first = np.flatnonzero(change | np.append(True, start[1:] + step[1:] > reach[:-1]))
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], start[first], (reach - step)[last]


def stretch_rows(bucket: np.ndarray, ids: np.ndarray, start: np.ndarray, span: np.ndarray, strings: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({
        "bucket": pa.array(bucket), "doc_id": pa.array(ids), "start": pa.array(start), "span": pa.array(span), "string": strings,
    })


def stretches_of(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": pa.array(ids), "start": pa.array(start), "end": pa.array(end)})


def united(stretches: DataFrame) -> DataFrame:
    """doc_id and its separate covered stretches, packed as pairs of start and end."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, packed = [], []
        for (doc_id,), group in runs(batches, 1):
            start, end = group["start"].to_numpy(), np.maximum.accumulate(group["end"].to_numpy())
            first = np.append(True, start[1:] > end[:-1])
            last = np.append(np.flatnonzero(first)[1:] - 1, len(start) - 1)
            ids.append(doc_id)
            packed.append(np.stack([start[first], end[last]], axis=1).astype(np.int64).tobytes())
            if len(ids) == 10_000:
                yield pa.record_batch({"doc_id": pa.array(ids), "covered": pa.array(packed, pa.binary())})
                ids, packed = [], []
        yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "covered": pa.array(packed, pa.binary())})

    return stretches.repartition("doc_id").sortWithinPartitions("doc_id", "start").mapInArrow(
        unite, "doc_id long, covered binary"
    )


def covered_bytes(docs: DataFrame) -> DataFrame:
    """doc_id and the packed stretches of its text that are covered by repeats, for documents that have any."""
    size = F.octet_length("text")
    long = docs.where(F.col("doc_id").isNotNull() & (size >= MATCH_BYTES))
    digests = stored(long.select("doc_id", F.unhex(F.md5("text")).alias("digest"), size.alias("size")), "digests")
    classes = digests.groupBy("digest").agg(F.min("doc_id").alias("same_as"), F.max("doc_id").alias("last")).where("same_as != last")
    copies = stored(
        digests.join(sized(stored(classes, "classes")), "digest").where("doc_id != same_as").select("doc_id", "size").distinct(),
        "copies",
    )
    firsts = long.select("doc_id", "text").join(sized(copies.select("doc_id")), "doc_id", "left_anti")
    total = digests.agg(F.sum("size")).first()[0] or 0
    found = stored(repeated_anchors(firsts, 64 + 2 * total // GRAMS // BUCKET_ANCHORS), "anchors")
    suffixes = found.agg(F.sum("span")).first()[0] or 0
    # At most some thousands of anchors are so common.
    least = max(COMMON, found.count() // 10_000)
    common = [r.key for r in found.groupBy("key").count().where(F.col("count") > least).collect()]
    stretches = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "span", "key")).alias("stretches"))
    repeats = indexed_repeats(firsts.join(stretches, "doc_id"), common, 64 + suffixes // BUCKET_SUFFIXES)
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    return stored(united(repeats.unionByName(whole)), "covered")


def kept_bytes(text: str, covered: bytes | None) -> tuple[bytes, int, int]:
    """What is left of a text, bytes removed, and removed runs."""
    raw = text.encode()
    if covered is None:
        return raw, 0, 0
    at, kept, spans = 0, [], np.frombuffer(covered, np.int64).reshape(-1, 2).tolist()
    for start, end in spans:
        kept.append(raw[at:start])
        at = end
    kept = b"".join([*kept, raw[at:]])
    return kept, len(raw) - len(kept), len(spans)


def with_covered(docs: DataFrame, covered: DataFrame, doc_id: Column) -> DataFrame:
    return docs.join(sized(covered.withColumnRenamed("doc_id", "covered_id")), doc_id == F.col("covered_id"), "left")


def removed_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``docs`` (doc_id, text).

    Removed is each byte covered by a string of 100 bytes that also starts
    earlier: in a document of smaller doc_id, or earlier in the same one.
    Strings never cross documents. Null texts are empty. Rows without a doc_id
    stand in no order: they lose nothing and cause no removal. Rows that
    repeat a doc_id are taken to repeat its text and do not count as earlier.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            rows = []
            for text, covered in zip(texts.to_pylist(), part.column("covered").to_pylist()):
                kept, removed, spans = kept_bytes(text, covered)
                rows.append((len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest()))
            size, removed, spans, digest = zip(*rows)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digest),
            })

    rows = with_covered(docs.select("doc_id", "text"), covered_bytes(docs), F.col("doc_id"))
    return rows.select("doc_id", "text", "covered").mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def unrepeated_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeats cut out of their texts; rows of which nothing is left go.

    Where a cut splits a character, its left-over bytes are dropped.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            kept = [kept_bytes(text, c)[0].decode(errors="ignore") for text, c in zip(texts.to_pylist(), part.column("covered").to_pylist())]
            yield pa.record_batch({"doc": part.column("doc"), "covered": part.column("covered"), "text": pa.array(kept, pa.string())})

    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    rows = with_covered(rows, covered_bytes(docs), F.col("doc.doc_id")).select("doc", "covered", "text")
    return (
        rows.mapInArrow(cut, rows.schema).where("covered is null or text != ''")
        .select(F.when(F.col("covered").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", F.col("text"))).alias("doc"))
        .select("doc.*")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated strings are removed."""
    return removed_repeats(spark.read.parquet(f"{root}/documents.parquet"))
