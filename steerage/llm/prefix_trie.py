"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves.

Each distinct sequence of first turns is a node. Its members are the conversations that
begin with it, and the root, which has no turn, holds all of them. A training or inference
job that computes each node once instead of once per member saves the node's last text for
every further member.

Conversations are sorted by id and cut into shards of at most ``shard`` of them. A shard keeps
one bitset of conversations for every (position, turn). Depth first, the members of a node
intersected with such bitsets give its children, and the set bits count them. Spark then adds
up the nodes of all shards by the hash of their turns, so neither a beginning nor a whole
conversation that very many share gathers in one task. What a subtree holds is counted without
following the trie level by level: each node belongs to its smallest member, and a second pass
over the shards counts each node only with that member.

Conversations are rows of an integer id and an array of (role, text) turns, which may be null
or empty; a null role or text counts as empty. Rows that repeat an id are members of their own.
Rows without an id belong to no node, other columns are ignored, and no rows give no nodes.
Turns are told apart by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.session import materialized

SHARD = 4_096
_ROOT = bytes(16)


def gathered_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """The ``turns`` of each conversation from rows of (turn, role, text), ordered by turn, role and text, nulls first."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(*keys).agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _hashed(turn: Column) -> Column:
    role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return F.struct(key.alias("key"), F.length(text).alias("chars"))


class _Node(NamedTuple):
    path: bytes
    parent: int  # the parent's place in the list of nodes
    depth: int
    members: int
    ends: int
    chars: int


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _positions(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def shard_nodes(conversations: list[list[dict]]) -> list[_Node]:
    """The trie of some conversations, each a list of hashed turns; parents come before their children."""
    holders: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for k, turns in enumerate(conversations):
        ended[len(turns)] = ended.get(len(turns), 0) | 1 << k
        for depth, turn in enumerate(turns):
            at = depth, turn["key"]
            holders[at] = holders.get(at, 0) | 1 << k
    nodes: list[_Node] = []
    waiting = [(_ROOT, -1, 0, (1 << len(conversations)) - 1, 0)]
    while waiting:
        path, parent, depth, members, chars = waiting.pop()
        here = len(nodes)
        nodes.append(_Node(path, parent, depth, members, members & ended.get(depth, 0), chars))
        left = members ^ nodes[-1].ends
        while left:
            turn = conversations[_lowest(left)][depth]
            child = left & holders[depth, turn["key"]]
            waiting.append((blake2b(path + turn["key"], digest_size=16).digest(), here, depth + 1, child, turn["chars"]))
            left ^= child
    return nodes


def _with_descendants(nodes: list[_Node], own: list[int]) -> list[int]:
    """Each node's value added up over its subtree."""
    total = list(own)
    for k in range(len(nodes) - 1, 0, -1):
        total[nodes[k].parent] += total[k]
    return total


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size).to_pydict()


def _members(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard, with the members' count, the first of them, and the ids that end there."""
    for shard in _shards(batches, size):
        nodes, ids = shard_nodes(shard["turns"]), shard["id"]
        first = [_lowest(node.members) for node in nodes]
        yield pa.RecordBatch.from_pydict(
            {
                "path": [node.path for node in nodes],
                "parent": pa.array([nodes[node.parent].path if node.depth else None for node in nodes], pa.binary()),
                "depth": pa.array([node.depth for node in nodes], pa.int64()),
                "n_convs": pa.array([node.members.bit_count() for node in nodes], pa.int64()),
                "n_ends": pa.array([node.ends.bit_count() for node in nodes], pa.int64()),
                "first_id": pa.array([ids[k] for k in first], pa.int64()),
                "first_whole": [shard["whole"][k] for k in first],
                "all_chars": pa.array(_with_descendants(nodes, [n.members.bit_count() * n.chars for n in nodes]), pa.int64()),
                "from_id": pa.array([ids[_lowest(n.ends)] if n.ends else None for n in nodes], pa.int64()),
                "end_ids": pa.array([",".join(str(ids[k]) for k in _positions(n.ends)) for n in nodes], pa.string()),
            }
        )


_MEMBERS = (
    "path binary, parent binary, depth long, n_convs long, n_ends long, first_id long, first_whole binary, "
    "all_chars long, from_id long, end_ids string"
)


def _owned(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct texts and leaves below each node of a shard, counted where the node's first member is."""
    for shard in _shards(batches, size):
        nodes = shard_nodes(shard["turns"])
        from_depth: dict[int, int] = {}
        for k, depth in enumerate(shard["owned_from"]):
            from_depth[depth] = from_depth.get(depth, 0) | 1 << k
        leaves = sum(1 << k for k, is_leaf in enumerate(shard["ends_in_leaf"]) if is_leaf)
        # Along a path, a conversation owns every node from a certain depth on.
        owners: list[int] = []
        for node in nodes:
            before = owners[node.parent] if node.depth else 0
            owners.append((before | from_depth.get(node.depth, 0)) & node.members)
        chars = [node.chars if owner else 0 for node, owner in zip(nodes, owners)]
        yield pa.RecordBatch.from_pydict(
            {
                "path": [node.path for node in nodes],
                "own_chars": pa.array(_with_descendants(nodes, chars), pa.int64()),
                "n_leaves": pa.array(_with_descendants(nodes, [(n.ends & leaves).bit_count() for n in nodes]), pa.int64()),
            }
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per path from sorted pieces of its list of ids, without holding the list."""
    pieces = ((path.as_py(), ids.as_py()) for batch in batches for path, ids in zip(batch["path"], batch["end_ids"]))
    for path, own in groupby(pieces, key=lambda piece: piece[0]):
        digest = sha256(next(own)[1].encode())
        for _, ids in own:
            digest.update(f",{ids}".encode())
        yield pa.RecordBatch.from_pydict({"path": [path], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, id: str = "conv_id", turns: str = "turns", shard: int = SHARD) -> DataFrame:
    """One row per node, named by its smallest member and its depth."""
    hashed = conversations.filter(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.transform(F.coalesce(turns, F.array()), _hashed).alias("turns")
    )
    whole = F.unhex(F.md5(F.array_join(F.transform("turns", lambda turn: F.hex(turn.key)), "")))
    hashed = materialized(hashed.withColumn("whole", whole))
    in_order = hashed.repartitionByRange("id", "whole").sortWithinPartitions("id", "whole")
    shards = materialized(in_order.mapInArrow(partial(_members, size=shard), _MEMBERS))
    nodes = materialized(
        shards.groupBy("path").agg(
            F.any_value("parent").alias("parent"),
            F.any_value("depth").alias("depth"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_ends").alias("n_ends"),
            F.min(F.struct("first_id", "first_whole")).alias("first"),
            F.sum("all_chars").alias("all_chars"),
        )
    )
    owners = nodes.groupBy("first").agg(
        F.min("depth").alias("owned_from"), F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").alias("ends_in_leaf")
    )
    owning = hashed.dropDuplicates(["id", "whole"]).join(
        owners.select(F.col("first.first_id").alias("id"), F.col("first.first_whole").alias("whole"), "owned_from", "ends_in_leaf"),
        ["id", "whole"],
    )
    below = owning.mapInArrow(partial(_owned, size=shard), "path binary, own_chars long, n_leaves long")
    pieces = shards.filter("n_ends > 0").select("path", "from_id", "end_ids")
    ends = pieces.repartition("path").sortWithinPartitions("path", "from_id").mapInArrow(_digests, "path binary, ends_sha256 string")
    # Rows of several kinds meet on the path, so that one aggregation replaces a join for each.
    facts = (
        nodes.drop("n_ends")
        .unionByName(below, allowMissingColumns=True)
        .unionByName(ends, allowMissingColumns=True)
        .unionByName(nodes.filter("depth > 0").select(F.col("parent").alias("path"), F.lit(1).alias("child")), allowMissingColumns=True)
    )
    found = facts.groupBy("path").agg(
        F.max("parent").alias("parent"),
        F.max("first.first_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("n_convs").alias("n_convs"),
        F.count("child").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        (F.max("all_chars") - F.sum("own_chars")).alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
    parents = nodes.select(F.col("path").alias("parent"), F.col("first.first_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
