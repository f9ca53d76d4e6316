"""Prefix trie over conversations, built by halving their depth again and again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.ranking import bucketed_row_number
from riskweave.session import stored

from .mixing import word_count

#: Ids of a list that are joined to one text before the lists are hashed.
JOINED_IDS = 20_000


def digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth, code and words: each conversation's turns numbered from 1 in order of ``turn``, null first.

    ``code`` is a digest of role and text, nulls being empty, and decides
    between turns of equal number. Repeated rows are turns of their own. Rows
    without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-(1 << 63))).alias("_turn"),
        digest(F.concat(F.char_length(role), F.lit(":"), role, text)).alias("code"), word_count(text).alias("words"),
    )
    # Ranking reads its input several times, so the texts are reduced to digests once.
    ranked = bucketed_row_number(stored(rows, "trie-digests"), ["conv_id"], ["_turn", "code"], "_rank")
    return ranked.select("conv_id", (F.col("_rank") + 1).cast("long").alias("depth"), "code", "words")


def block_halves(turns: DataFrame, levels: int) -> list[DataFrame]:
    """For blocks of 2, 4, ... turns: the digests of both halves, ``right`` null where the conversation ends before."""
    found, below = [], turns.select("conv_id", (F.col("depth") - 1).alias("block"), "code")
    for _ in range(levels):
        side = F.col("block") % 2
        halves = below.groupBy("conv_id", F.floor(F.col("block") / 2).alias("half_of")).agg(
            F.min(F.when(side == 0, F.col("code"))).alias("left"), F.min(F.when(side == 1, F.col("code"))).alias("right")
        )
        found.append(stored(halves.withColumnRenamed("half_of", "block"), "trie-halves"))
        below = found[-1].select("conv_id", "block", digest(F.concat("left", F.coalesce("right", F.lit(b"")))).alias("code"))
    return found


def block_trees(turns: DataFrame, halves: list[DataFrame], root: int) -> list[DataFrame]:
    """For blocks of 1, 2, 4, ... turns: the prefix that each one continues (``tree``), named by its smallest conversation.

    A tree of even height is cut at half its depth. The cut prefixes get names;
    what lies above them stays one tree, and what follows each is a tree of its
    own. All trees of a height are cut in one step.
    """
    top = halves[-1].select("conv_id", "block") if halves else turns.select("conv_id", (F.col("depth") - 1).alias("block"))
    trees = [top.withColumn("tree", F.lit(root).cast("long"))]
    for both in reversed(halves):
        cut = both.join(trees[0], ["conv_id", "block"])
        # Stored, so that a prefix common to very many conversations can be split in the join.
        names = stored(cut.groupBy("tree", "block", "left").agg(F.min("conv_id").alias("name")), "trie-names")
        upper = F.struct((F.col("block") * 2).alias("block"), "tree")
        lower = F.when(F.col("right").isNotNull(), F.struct((F.col("block") * 2 + 1).alias("block"), F.col("name").alias("tree")))
        parts = cut.join(names, ["tree", "block", "left"]).select("conv_id", F.explode(F.array(upper, lower)).alias("part"))
        trees.insert(0, stored(parts.where("part is not null").select("conv_id", "part.*"), "trie-trees"))
    return trees


def subtree_totals(nodes: DataFrame, path: DataFrame, trees: list[DataFrame], values: list[str]) -> DataFrame:
    """For each node of ``nodes`` what its descendants add to ``values``: conv_id, depth and the sums.

    Works back up through the cuts: the total of each lower tree goes to all
    nodes between its cut prefix and the top of the tree it was cut from, and
    is part of that tree's own total.
    """
    sums = [F.sum(v).alias(v) for v in values]
    below = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("tree"), (F.col("depth") - 1).alias("block")).agg(*sums)
    grafts = []
    for level, above in enumerate([*trees[1:], None]):
        below = stored(below, "trie-totals")
        if above is None:
            break
        lower = below.where("block % 2 = 1").withColumnRenamed("tree", "conv_id")
        on_path = path.withColumn("block", F.shiftright(F.col("depth") - 1, level) + 1)
        grafts.append(on_path.join(lower, ["conv_id", "block"]).select(F.col("node").alias("conv_id"), "depth", *values))
        half = F.floor(F.col("block") / 2).alias("block")
        lifted = lower.select("conv_id", half, *values).join(above, ["conv_id", "block"]).select("tree", "block", *values)
        below = below.where("block % 2 = 0").select("tree", half, *values).union(lifted).groupBy("tree", "block").agg(*sums)
    found = below.select(F.col("tree").alias("conv_id"), F.lit(0).cast("long").alias("depth"), *values)
    for graft in grafts:
        found = found.union(graft)
    return found.groupBy("conv_id", "depth").agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over all conversations, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text, numbered as ``numbered_turns``
    says. ``conversations`` (conv_id) may name more of them, which are without
    turns. A node stands for the conversations that begin with the same turns:

    conv_id, depth: the smallest of them, and how many turns they share; parent_conv_id: null for the root;
    n_convs, n_children, n_leaves: conversations, child nodes, and nodes without children at or below it;
    saved_tokens: words not stored again at or below it if each node keeps its last turn once.

    The second table has conv_id, node and depth. Without conversations both are empty.
    """
    steps = stored(numbered_turns(turns), "trie-turns")
    everyone = steps.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id is not null"))
    everyone = stored(everyone.distinct(), "trie-conversations")
    root, size = everyone.agg(F.min("conv_id"), F.count("*")).first()
    levels = max(0, (steps.agg(F.max("depth")).first()[0] or 1) - 1).bit_length()
    trees = block_trees(steps, block_halves(steps, levels), root or 0)
    parents = trees[0].select("conv_id", (F.col("block") + 1).alias("depth"), F.col("tree").alias("parent_conv_id"))
    placed = stored(steps.join(parents, ["conv_id", "depth"]), "trie-steps")
    prefix = ["parent_conv_id", "depth", "code"]
    named = stored(
        placed.groupBy(*prefix).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.min("words").alias("words")),
        "trie-prefixes",
    )
    path = stored(placed.join(named, prefix).select("conv_id", "depth", "node"), "trie-path")

    top = everyone.sparkSession.createDataFrame(
        [(root, 0, None, size, 0)] if size else [], "conv_id long, depth long, parent_conv_id long, n_convs long, words long"
    )
    nodes = top.union(named.select(F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "words"))
    children = named.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored(
        nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")),
        "trie-nodes",
    )
    totals = ["n_leaves", "saved_tokens"]
    below = subtree_totals(nodes, path, trees, totals)
    below = below.select("conv_id", "depth", *[F.col(t).alias(f"{t}_below") for t in totals])
    summed = nodes.join(below, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        *[(F.col(t) + F.coalesce(f"{t}_below", F.lit(0))).alias(t) for t in totals],
    )
    last = path.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = everyone.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", F.lit(root)).alias("node"), F.coalesce("last.depth", F.lit(0)).alias("depth")
    )
    return summed, ends


def list_digests(ends: DataFrame) -> DataFrame:
    """node, depth and ends_sha256: the digest of each node's conv_ids in rising order, joined by commas.

    However many end at one node, tasks join bounded runs of them, and only
    the joined texts of a node meet in one task, which reads them one by one.
    """
    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).append_column("run", pa.array([i // JOINED_IDS for i in range(len(batch))]))
            runs = table.group_by(["node", "depth", "run"], use_threads=False).aggregate([("conv_id", "list"), ("conv_id", "min")])
            joined = [",".join(map(str, ids)) for ids in runs["conv_id_list"].to_pylist()]
            yield pa.record_batch({
                "node": runs["node"].combine_chunks(), "depth": runs["depth"].combine_chunks(),
                "first": runs["conv_id_min"].combine_chunks(), "ids": pa.array(joined, pa.string()),
            })

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hashed = None, None
        for batch in batches:
            found = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == key:
                    hashed.update(b"," + ids.encode())
                    continue
                if key:
                    found.append((*key, hashed.hexdigest()))
                key, hashed = (node, depth), hashlib.sha256(ids.encode())
            if found:
                yield pa.record_batch([*map(pa.array, zip(*found))], ["node", "depth", "ends_sha256"])
        if key:
            yield pa.record_batch([*map(pa.array, zip((*key, hashed.hexdigest())))], ["node", "depth", "ends_sha256"])

    runs = (
        ends.select("node", "depth", "conv_id").repartitionByRange("node", "depth", "conv_id")
        .sortWithinPartitions("node", "depth", "conv_id").mapInArrow(join_runs, "node long, depth long, first long, ids string")
    )
    return (
        runs.repartition("node", "depth").sortWithinPartitions("node", "depth", "first")
        .mapInArrow(hash_lists, "node long, depth long, ends_sha256 string")
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie``, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    digests = list_digests(ends).withColumnRenamed("node", "conv_id")
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))
    )
