"""Near-duplicate documents: a Jaccard join of word shingles by prefix filtering, rarest shingles first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import stored

from .components import components, linked_roots, sized
from .shingles import shingle_sets
from .texts import text_parts
from .vectors import runs

#: Similarity in hundredths from which two documents are linked.
LEAST_PERCENT = 75
#: Shingles are counted in this many slots, so the table of counts has a fixed size.
COUNT_BITS, COUNT_BLOCKS = 20, 64
#: Prefix shingles that meet in one task, and documents compared in one block.
BUCKET_ROWS, BLOCK_ROWS = 400_000, 1024
#: Documents of a large group that are compared with all its others, on average.
CENTRES = 32
#: Cells of the table in which overlaps are added up at a time.
OVERLAP_CELLS = 4_000_000


def prefix_length(n: int) -> int:
    """Shingles of a set of n of which a similar set must share at least one."""
    return n + (-LEAST_PERCENT * n) // 100 + 1


def digest(shingles: np.ndarray) -> bytes:
    """16 bytes that are equal for equal sets."""
    product = np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1)))
    return int(shingles.sum(dtype=np.uint64)).to_bytes(8) + int(product).to_bytes(8)


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """A set's shingles counted by hash range, in a power of two of ranges that hold two to four each."""
    bits = max(1, (len(shingles) // 4).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8)


def may_match(sizes: np.ndarray, cells: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """Which sets have another, on a different side, of fitting length and with room for the overlap asked for.

    The room is what their counts by hash range have in common. This is the
    suffix filter: it needs a thirtieth of the sets themselves.
    """
    order = np.argsort(sizes, kind="stable")
    keep = np.zeros(len(sizes), bool)
    for width in np.unique([len(c) for c in cells]):
        # A fitting partner has the same ranges or, if longer, ranges of half the width.
        near = [i for i in order if len(cells[i]) in (width, 2 * width)]
        table = np.array([c.reshape(width, -1).sum(axis=1) for c in (cells[i] for i in near)], np.uint8)
        near, length, beside = np.array(near), sizes[near], side[near]
        ends = np.searchsorted(length, 100 * length // LEAST_PERCENT, side="right")
        for at in range(int(np.searchsorted([len(cells[i]) for i in near], width, side="right"))):
            if at + 1 < ends[at]:
                most = np.minimum(table[at], table[at + 1 : ends[at]]).sum(axis=1, dtype=np.int64)
                fits = (100 + LEAST_PERCENT) * most >= LEAST_PERCENT * (length[at] + length[at + 1 : ends[at]])
                fits &= beside[at + 1 : ends[at]] != beside[at]
                keep[near[at]] |= fits.any()
                keep[near[at + 1 : ends[at]][fits]] = True
    return keep


def signatures(docs: DataFrame) -> DataFrame:
    """Size and digest of every document's shingle set, and behind them each task's shingle counts by slot."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for part, texts in text_parts(batches):
            sets = shingle_sets(texts)
            counts += np.bincount(
                (np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts)
            )
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([digest(s) for s in sets], pa.binary()),
                "cells": pa.array([cell_counts(s).tobytes() for s in sets], pa.binary()),
                "block": pa.nulls(len(sets), pa.int32()), "counts": pa.nulls(len(sets), pa.binary()),
            })
        if counts.any():
            blobs = [block.astype(np.int32).tobytes() for block in np.split(counts, COUNT_BLOCKS)]
            yield pa.record_batch({
                "doc_id": pa.nulls(COUNT_BLOCKS, pa.int64()), "n_shingles": pa.nulls(COUNT_BLOCKS, pa.int64()),
                "digest": pa.nulls(COUNT_BLOCKS, pa.binary()), "cells": pa.nulls(COUNT_BLOCKS, pa.binary()),
                "block": pa.array(range(COUNT_BLOCKS), pa.int32()),
                "counts": pa.array(blobs, pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, cells binary, block int, counts binary"
    )


def slot_counts(signed: DataFrame) -> np.ndarray:
    """Occurrences of shingles over all documents, by slot."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.record_batch({
            "block": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary()),
        })

    rows = signed.where("block is not null").select("block", "counts").repartition(COUNT_BLOCKS, "block").mapInArrow(
        add, "block int, counts binary"
    ).collect()
    total = np.zeros((COUNT_BLOCKS, (1 << COUNT_BITS) // COUNT_BLOCKS), np.int64)
    for row in rows:
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def shared_prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Prefix shingles that a document has in common with another of a fitting length.

    Returns shingle, doc_id, n and place, the shingle's position from the
    rarest on. Prefixes travel packed by hash bucket; a shingle so common that
    it would fill a bucket is spread over several and kept without a look.
    """
    buckets = max(64, int(counts.sum() // 4 // BUCKET_ROWS))
    common = BUCKET_ROWS // 4 + 8 * int(counts.mean())
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            found, ids = [], part.column("doc_id").to_pylist()
            for doc_id, shingles in zip(ids, shingle_sets(texts)):
                if doc_id is None or not len(shingles):
                    continue
                often = shared.value[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                order = np.argsort(often, kind="stable")[: prefix_length(len(shingles))]
                rows = np.empty(len(order), ENTRY)
                rows["shingle"], rows["doc_id"], rows["n"] = shingles[order], doc_id, len(shingles)
                rows["place"] = np.arange(len(order))
                found.append((rows, often[order]))
            if not found:
                continue
            rows, often = (np.concatenate(column) for column in zip(*found))
            spread = np.where(often > common, 1 + rows["doc_id"] % (1 + often // common), 0)
            bucket = ((rows["shingle"] % np.uint64(buckets)).astype(np.int64) + spread) % buckets
            key = bucket * 2 + (spread > 0)
            order = np.argsort(key, kind="stable")
            key, rows = key[order], rows[order]
            keys, starts = np.unique(key, return_index=True)
            yield pa.record_batch({
                "bucket": pa.array(keys), "rows": pa.array([r.tobytes() for r in np.split(rows, starts[1:])], pa.binary()),
            })

    def partners(batch: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(blob, ENTRY) for blob in batch["rows"]])
        if not batch["bucket"].iloc[0] % 2:
            rows = rows[np.lexsort((rows["n"], rows["shingle"]))]
            a, b = rows[:-1], rows[1:]
            same = a["shingle"] == b["shingle"]
            fits = same & (100 * a["n"].astype(np.int64) >= LEAST_PERCENT * b["n"].astype(np.int64))
            # Of just two documents, what follows the shingle in either must also leave room for the overlap.
            alone = same & ~np.append(False, same[:-1]) & ~np.append(same[1:], False)
            rest = np.minimum(a["n"] - a["place"], b["n"] - b["place"]).astype(np.int64)
            fits &= ~alone | ((100 + LEAST_PERCENT) * rest >= LEAST_PERCENT * (a["n"].astype(np.int64) + b["n"]))
            rows = rows[np.append(fits, False) | np.append(False, fits)]
        return pd.DataFrame({
            "shingle": rows["shingle"].view(np.int64) if len(rows) else [], "doc_id": rows["doc_id"], "n": rows["n"], "place": rows["place"],
        })

    packed = docs.select("doc_id", "text").mapInArrow(prefixes, "bucket long, rows binary")
    return packed.groupBy("bucket").applyInPandas(partners, "shingle long, doc_id long, n int, place int")


#: One prefix shingle of one document.
ENTRY = np.dtype([("shingle", np.uint64), ("doc_id", np.int64), ("n", np.int32), ("place", np.int32)])


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Square table of the pairs of sets that are similar."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[False, (100 + LEAST_PERCENT) * common >= LEAST_PERCENT * sizes.sum()], [False, False]])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = times > 1
    owner, column = owner[met[column]], (np.cumsum(met) - 1)[column[met[column]]]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, OVERLAP_CELLS // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(met.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(met.sum()) - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        overlap += has @ has.T
    return (100 + LEAST_PERCENT) * overlap.astype(np.int64) >= LEAST_PERCENT * (sizes[:, None] + sizes)


KEYS = ["leader", "first", "second"]


def block_links(docs: DataFrame, cells: DataFrame, placed: DataFrame) -> DataFrame:
    """Links a, b that connect all similar documents within each pair of blocks.

    ``placed`` has a row for every document of a pair (leader, first, second)
    and its own block; two different blocks are compared only with each other.
    Whole sets are fetched only for documents that pass the suffix filter, and
    a pair of blocks gives one link per connected document, not all its pairs.
    """

    def sides(first: int, second: int, own: np.ndarray) -> np.ndarray:
        return np.arange(len(own)) if first == second else own

    def suffix_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, first, second), group in runs(batches, 3):
            counts = [np.frombuffer(c, np.uint8) for c in group["cells"].to_pylist()]
            keep = may_match(group["n_shingles"].to_numpy(), counts, sides(first, second, group["own"].to_numpy()))
            if keep.any():
                yield from group.drop_columns(["cells", "n_shingles"]).filter(pa.array(keep)).combine_chunks().to_batches()

    member = sized(stored(
        placed.join(cells, "doc_id").select(*KEYS, "own", "doc_id", "n_shingles", "cells")
        .repartition(*KEYS).sortWithinPartitions(*KEYS)
        .mapInArrow(suffix_filter, "leader long, first long, second long, own long, doc_id long"),
        "members",
    ))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "shingles": sets})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, first, second), group in runs(batches, 3):
            if group.num_rows < 2:
                continue
            group = group.sort_by("doc_id")
            ids, side = group["doc_id"].to_numpy(), sides(first, second, group["own"].to_numpy())
            linked = similar_pairs([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()])
            root = linked_roots(linked & (side[:, None] != side))
            moved = np.flatnonzero(root != np.arange(len(ids)))
            if len(moved):
                yield pa.record_batch({"a": pa.array(ids[moved]), "b": pa.array(ids[root[moved]])})

    texts = docs.select("doc_id", "text").join(sized(stored(member.select("doc_id").distinct(), "members")), "doc_id", "left_semi")
    gathered = texts.mapInArrow(to_sets, "doc_id long, shingles binary").join(member, "doc_id")
    return (
        gathered.select(*KEYS, "own", "doc_id", "shingles").repartition(*KEYS).sortWithinPartitions(*KEYS)
        .mapInArrow(compare, "a long, b long")
    )


def unsettled_blocks(member: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of blocks still to be compared in large groups, whose documents ``labels`` connects in part.

    A group's largest component needs no comparison within itself. Its blocks
    meet only those of the other documents, which also meet one another.
    """
    member = stored(
        member.where(f"n > {BLOCK_ROWS}").join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("leader", "doc_id", "n", F.coalesce("component_id", "doc_id").alias("component_id")),
        "large-groups",
    )
    largest = (
        member.groupBy("leader", "n", "component_id").agg(F.count("*").alias("size"))
        .groupBy("leader", "n").agg(F.max(F.struct("size", "component_id")).alias("main")).where("main.size < n")
        .select(
            "leader", F.col("main.component_id").alias("main"), F.ceil(F.col("main.size") / BLOCK_ROWS).alias("settled"),
            F.ceil((F.col("n") - F.col("main.size")) / BLOCK_ROWS).alias("open"),
        )
    )
    draw, is_main = F.xxhash64("doc_id"), F.col("component_id") == F.col("main")
    return (
        member.join(largest, "leader")
        .withColumn("own", F.when(is_main, F.pmod(draw, "settled")).otherwise(F.col("settled") + F.pmod(draw, "open")))
        .withColumn("from", F.when(is_main, F.col("settled")).otherwise(F.lit(0)))
        .select("leader", "doc_id", "own", F.explode(F.sequence("from", F.col("settled") + F.col("open") - 1)).alias("other"))
        .select("leader", "doc_id", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    )


def linked_components(docs: DataFrame, signed: DataFrame, shared: DataFrame) -> DataFrame:
    """id and component_id of all documents similar to another among those that share a prefix shingle.

    All documents with a shingle in common are compared where its leader, the
    document in which it comes first, gathers them. Large groups are cut into
    blocks, and some documents drawn as centres join every block, so that near
    copies connect at a cost in proportion to their number. Only documents
    that are then still apart are compared across blocks.
    """
    leaders = shared.groupBy("shingle").agg(F.min(F.struct("place", "doc_id"))["doc_id"].alias("leader"))
    member = stored(shared.join(leaders, "shingle").select("leader", "doc_id").distinct(), "members")
    member = member.join(member.groupBy("leader").agg(F.count("*").alias("n")), "leader")
    cells = signed.where("block is null").select("doc_id", "n_shingles", "cells").dropDuplicates(["doc_id"])
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    centre = (F.col("n") > BLOCK_ROWS) & (F.pmod(F.xxhash64("leader", "doc_id"), "n") < CENTRES)
    block = F.explode(F.when(centre, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own)))
    placed = member.select("leader", "doc_id", block.alias("own")).withColumns({"first": F.col("own"), "second": F.col("own")})
    links = stored(block_links(docs, cells, placed), "links")
    labels = components(links)
    apart = stored(unsettled_blocks(member, labels), "apart")
    if apart.isEmpty():
        return labels
    return components(links.union(block_links(docs, cells, apart)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents are linked when 100 times their common shingles reach 75
    times their union; a component holds all documents that links connect and
    is named by its smallest doc_id. Documents without words have no shingles
    and are on their own, as is a row without a doc_id, whose component is
    null. Rows that repeat a doc_id are taken to repeat its text. Equal sets
    are joined first, and one document then stands for them.
    """
    signed = stored(signatures(docs), "signatures")
    rows = signed.where("block is null").select("doc_id", "n_shingles", "digest")
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest").agg(
        F.min("doc_id").alias("same_as"), F.max("doc_id").alias("last")
    ).where("last != same_as").drop("last")
    copies = stored(
        rows.join(sized(stored(classes, "classes")), ["n_shingles", "digest"]).where("doc_id != same_as")
        .select("doc_id", "same_as").distinct(),
        "copies",
    )
    firsts = docs.select("doc_id", "text").join(sized(copies), "doc_id", "left_anti")
    shared = stored(shared_prefixes(firsts, slot_counts(signed)), "shared")
    labels = linked_components(firsts, signed, shared).withColumnRenamed("id", "same_as")
    return (
        rows.join(sized(copies), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("same_as", "doc_id").alias("same_as"))
        .join(sized(stored(labels, "labels")), "same_as", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "same_as").alias("component_id"))
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that of the smallest doc_id. Rows without an id stay."""
    found = near_duplicates(docs)
    dropped = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    whole = docs.select(F.struct("*").alias("doc"))
    return whole.join(sized(dropped), F.col("doc.doc_id") == dropped["doc_id"], "left_anti").select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
