import hashlib
import random

import pytest

from riskweave.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string"


def brute(turns, extra=()):
    """The trie as a plain table of prefixes."""
    convs = {c: [] for c in [*(r[0] for r in turns), *extra] if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in convs.items()}
    members, ends = {}, {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
        ends.setdefault(path, []).append(c)
    rows = set()
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        ids = ",".join(map(str, sorted(ends.get(prefix, []))))
        rows.add((min(own), len(prefix), parent, len(own), len(children), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("longest", [1, 2, 5, 19])
def test_equals_a_table_of_prefixes(spark, monkeypatch, longest):
    monkeypatch.setattr(trie, "JOINED_IDS", 3)
    rng = random.Random(longest)
    # Made-up chat turns from few words, so that many conversations begin alike.
    turns = [
        (c, t, rng.choice(["user", "assistant"]) if t % 7 == 3 else "user", "a b" if rng.random() < 0.8 else rng.choice(["", "c", "a b d"]))
        for c in rng.sample(range(-50, 900), 60) for t in range(rng.randint(1, longest))
    ]
    turns += [(1000 + c, t, "user", "a b") for c in range(40) for t in range(longest)]
    table = spark.createDataFrame(turns, TURNS).repartition(5)
    extra = spark.createDataFrame([(2000,), (2001,), (turns[0][0],)], "conv_id long")
    found = trie.trie_report(table, extra)
    assert {tuple(r[c] for c in COLUMNS) for r in found.collect()} == brute(turns, [2000, 2001])


def test_odd_rows(spark):
    turns = [
        (1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"), (2, 9, "", ""),
        (3, 1, "use", "rfirst"), (None, 1, "user", "no id"), (4, 1, "user", "w " * 50_000),
    ]
    table = spark.createDataFrame([(*r, "x", 7) for r in turns], TURNS + ", node string, depth int")
    assert {tuple(r[c] for c in COLUMNS) for r in trie.trie_report(table).collect()} == brute(turns)
    empty = table.limit(0)
    assert trie.trie_report(empty).count() == 0
    only = spark.createDataFrame([(6,), (8,)], "conv_id long")
    assert {tuple(r[c] for c in COLUMNS) for r in trie.trie_report(empty, only).collect()} == brute([], [6, 8])
