"""The trie of shared beginnings against one built by plain loops."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest

from steerage.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def _slow_trie(conversations):
    """Nodes by trying every beginning of every conversation."""
    whole = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations if c is not None]
    paths = {turns[:d] for _, turns in whole for d in range(len(turns) + 1)}
    members = {p: sorted(c for c, turns in whole if turns[: len(p)] == p) for p in paths}
    children = {p: [q for q in paths if len(q) == len(p) + 1 and q[:-1] == p] for p in paths}
    rows = []
    for p in paths:
        below = [q for q in paths if q[: len(p)] == p]
        ends = ",".join(map(str, sorted(c for c, turns in whole if turns == p)))
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        leaves = sum(not children[q] for q in below)
        parent = members[p[:-1]][0] if p else None
        counts = len(members[p]), len(children[p]), leaves, saved
        rows.append((members[p][0], len(p), parent, *counts, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _made_up(seed, count):
    draw = Random(seed)
    said = [("user", "é"), ("user", "hello"), ("assistant", "hello"), (None, None), ("", ""), ("us", "erhello")]
    rows = [(draw.randrange(-5, 40), [draw.choice(said) for _ in range(draw.randrange(6))]) for _ in range(count)]
    # Repeated rows, conversations without an id, without turns, and one that is long.
    return rows + rows[:5] + [(None, [said[0]]), (7, None), (3, []), (11, [said[1]] * 300)]


@pytest.mark.parametrize("shard", [1, 7, 4_096])
def test_equals_trying_every_beginning(spark, shard):
    rows = _made_up(shard, 60)
    frame = spark.createDataFrame([(c, turns, "kept out") for c, turns in rows], SCHEMA)
    assert sorted(map(tuple, trie.prefix_trie(frame, shard=shard).collect()), key=repr) == _slow_trie(rows)


def test_no_conversations_have_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "y"), (1, 1, "a", None), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in trie.gathered_turns(frame, "conv_id").collect()}
    assert found == {1: [(None, "y"), ("a", None), ("b", "x")], 2: [(None, None)]}
