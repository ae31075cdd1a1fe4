"""The prefix trie against a plain walk. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from nnfactor.llm import prefix_trie
from nnfactor.storage import Scratch

TURNS = "conv_id long, turn long, role string, text string, depth string"


def walked(rows, more=()) -> dict:
    talks = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks[c].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(talks):
        turns = [t[1:] for t in sorted(talks[c])]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    kids, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            kids[path[:-1]] += 1
    for path, m in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not kids[path]
            saved[path[:d]] += (len(m) - 1) * len(path[-1][1].encode()) if path else 0
    out = {}
    for path, m in members.items():
        parent = members[path[:-1]][0][0] if path else None
        ends = hashlib.sha256(",".join(str(c) for c, last in m if last).encode()).hexdigest()
        out[m[0][0], len(path)] = (parent, len(m), kids[path], leaves[path], saved[path], ends)
    return out


@pytest.mark.parametrize("last_arcs", [50_000, 5])
def test_subtrees_equal_a_walk(spark, monkeypatch, last_arcs):
    monkeypatch.setattr(prefix_trie, "LAST_ARCS", last_arcs)
    monkeypatch.setattr(prefix_trie, "SALTS", 3)
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", "bot"]), draw.choice(["hi", "né", None]), "x") for c in range(40) for t in range(draw.randint(1, 4))]
    rows += [(c, t, "user", f"again {t}", "x") for c in range(100, 130) for t in (5, 6)]  # copies of one conversation
    rows += [(50, None, None, None, None), (50, 0, "a", "b", None), (51, 0, "a", "b", None), (None, 1, "user", "lost", None), (60, 1, "twice", "t", None), (60, 1, "twice", "t", None), (-3, 0, "user", "long" * 300_000, None)]
    rows += [(70, t, "user", "deep", None) for t in range(60)]
    scratch = Scratch(spark, "test")
    more = [(200,), (-9,), (None,), (50,)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), scratch, spark.createDataFrame(more, "conv_id long"))
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in trie.collect()}
    scratch.close()
    assert got == walked(rows, [200, -9, 50])


def test_no_conversations_give_no_nodes(spark):
    scratch = Scratch(spark, "test")
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), scratch).count() == 0
    scratch.close()
