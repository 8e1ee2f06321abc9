"""Tree of the beginnings that conversations share.

Training on conversations with common first turns can reuse the work on them.  A node of the tree
is a distinct sequence of first turns; the conversations that start with it are its members.

1. Every turn gets an id, every conversation its list of ids; the lists are dealt to shards by
   ranges of their order, so each node lies in one shard or in neighbouring ones.
2. A shard pads its lists to a matrix with one column per turn and sorts the rows.  Marking where a
   column changes, and carrying each mark on to the later columns, gives the first row of every
   node; sums between these rows give the figures of all nodes of a depth at once.
3. Only nodes on the first or last path of a shard can go on in the next one.  Their parts are
   added up, less what two neighbouring shards both counted.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telmart.llm.text import WORD, stored

# Turns a shard should hold, and columns that are sorted at once.
SHARD_TURNS = 500_000
WIDTH = 32
# Marks the end of a conversation in a matrix; no turn has this id.
END = -(1 << 63)
ROOT_KEY = 1

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_OUTER = ("key long, parent_key long, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
# Parts of nodes, and the first and last path of a shard: keys of the nodes, words of the first one's turns.
_PARTS = _OUTER + ", ends string, shard long, first array<long>, first_words array<long>, last array<long>"
_FIXES = "key long, shard long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_TYPES = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}


def _arrow(columns: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])


def _keys(parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Keys of nodes, from their parents' keys and their last turns."""
    mixed = parents.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ ids.view(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(33))).view(np.int64)


class Level:
    """All nodes of one depth in a shard, in the order of their sequences."""

    def __init__(self, parent, keys, words, convs, starts, node, length, depth):
        self.parent, self.keys, self.words = parent, keys, words
        self.n_convs = np.diff(np.append(starts, len(convs)))
        self.conv_id = np.minimum.reduceat(convs, starts)
        done = length == depth
        self.ended = convs[done]
        self.end_bounds = np.searchsorted(node[done], np.arange(len(starts) + 1))


def levels(convs: np.ndarray, length: np.ndarray, ids: np.ndarray, words: np.ndarray) -> list[Level]:
    """The nodes of a shard by depth; ``ids`` and ``words`` hold the turns of all conversations in turn."""
    first_turn = np.cumsum(length) - length
    rows = np.argsort(convs, kind="stable")
    node = np.zeros(len(rows), np.int64)
    found = [Level(node[:1], np.array([ROOT_KEY]), np.zeros(1, np.int64), convs[rows], node[:1], node, length[rows], 0)]
    for start in range(0, int(length.max()), WIDTH):
        longer = length[rows] > start
        rows, node = rows[longer], node[longer]
        matrix = np.full((len(rows), min(WIDTH, int(length.max()) - start)), END)
        for column in range(matrix.shape[1]):
            going = length[rows] > start + column
            matrix[going, column] = ids[first_turn[rows[going]] + start + column]
        order = np.lexsort((convs[rows], *matrix.T[::-1], node))
        rows, node, matrix = rows[order], node[order], matrix[order]
        changed = np.ones((len(rows), matrix.shape[1] + 1), bool)
        changed[1:, 0] = node[1:] != node[:-1]
        changed[1:, 1:] = matrix[1:] != matrix[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)[:, 1:]
        for column in range(matrix.shape[1]):
            members = np.flatnonzero(matrix[:, column] != END)
            new = changed[members, column]
            starts, depth = np.flatnonzero(new), start + column + 1
            firsts, parent = members[starts], node[members[starts]]
            node[members] = np.cumsum(new) - 1
            found.append(Level(parent, _keys(found[-1].keys[parent], matrix[firsts, column]),
                               words[first_turn[rows[firsts]] + depth - 1], convs[rows[members]], starts,
                               node[members], length[rows[members]], depth))
    return found


def _add_up(found: list[Level]) -> None:
    """Set children, leaves and saved words of every node, from the deepest level up."""
    for level in found:
        level.n_children, level.n_leaves = np.zeros((2, len(level.keys)), np.int64)
        level.saved_tokens = (level.n_convs - 1) * level.words
    for above, level in zip(found[-2::-1], found[:0:-1]):
        level.n_leaves[level.n_children == 0] = 1
        np.add.at(above.n_children, level.parent, 1)
        np.add.at(above.n_leaves, level.parent, level.n_leaves)
        np.add.at(above.saved_tokens, level.parent, level.saved_tokens)
    found[0].n_leaves[found[0].n_children == 0] = 1


def _shard_nodes(found: list[Level]):
    """Arrow batches of the nodes of a shard; those on its outer paths carry their keys."""
    for depth, level in enumerate(found):
        n = len(level.keys)
        outer = np.zeros(n, bool)
        outer[[0, -1]] = True
        above = found[depth - 1] if depth else None
        inner_parent = np.zeros(n, bool)
        if depth:
            inner_parent = (level.parent > 0) & (level.parent < len(above.keys) - 1)
        ends = [",".join(map(str, level.ended[a:b].tolist())) for a, b in zip(level.end_bounds, level.end_bounds[1:])]
        yield {
            "key": pa.array(level.keys, mask=~outer),
            "parent_key": pa.array(above.keys[level.parent] if depth else level.keys, mask=inner_parent | (depth == 0)),
            "depth": pa.array(np.full(n, depth)), "conv_id": pa.array(level.conv_id),
            "parent_conv_id": pa.array(above.conv_id[level.parent] if depth else level.conv_id, mask=~inner_parent),
            **{name: pa.array(getattr(level, name)) for name in _SUMS},
            "ends_sha256": pa.array([None if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, outer)], pa.string()),
            "ends": pa.array([e if o else None for e, o in zip(ends, outer)], pa.string()),
        }


def _outer_paths(found: list[Level]) -> dict:
    """Keys along the first and the last conversation of a shard."""
    first, last = [0], [0]
    while found[first[-1]].end_bounds[1] == 0:
        first.append(first[-1] + 1)
    while found[last[-1]].n_children[-1]:
        last.append(last[-1] + 1)
    return {"first": [int(found[d].keys[0]) for d in first], "first_words": [int(found[d].words[0]) for d in first],
            "last": [int(found[d].keys[-1]) for d in last]}


def _tree_of_shard(batches):
    """Nodes of one range of conversations, then one row with the outer paths."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    turns = [rows[c].combine_chunks() for c in ("ids", "words")]
    length = turns[0].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    found = levels(rows["conv_id"].to_numpy(), length, *(t.flatten().to_numpy() for t in turns))
    _add_up(found)
    shard = TaskContext.get().partitionId()
    schema = _arrow(_PARTS)

    def batch(columns: dict, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    for columns in _shard_nodes(found):
        n = len(columns["depth"])
        yield batch({**columns, "shard": pa.array(np.full(n, shard))}, n)
    paths = _outer_paths(found)
    yield batch({"shard": pa.array([shard]), **{name: pa.array([p], pa.list_(pa.int64())) for name, p in paths.items()}}, 1)


def _counted_twice(batches):
    """What to take off the nodes that a shard and the one before it share."""
    for batch in batches:
        fixes = []
        for shard, first, words, last in zip(*(batch[c].to_pylist() for c in ("shard", "first", "first_words", "before"))):
            shared = next((d for d, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
            saved = 0
            for depth in range(shared - 1, -1, -1):
                saved += words[depth]
                fixes.append({"key": first[depth], "shard": shard, "n_convs": 0, "n_children": -int(depth < shared - 1),
                              "n_leaves": -int(len(last) == shared), "saved_tokens": saved})
        yield pa.RecordBatch.from_pylist(fixes, _arrow(_FIXES))


def _joined_parts(batches):
    """One row for each node from its parts, which come together and by shard."""
    def parts():
        for batch in batches:
            yield from batch.to_pylist()

    for _, group in groupby(parts(), lambda p: p["key"]):
        node, digest, any_end = None, hashlib.sha256(), False
        fixes = dict.fromkeys(_SUMS, 0)
        for part in group:
            for name in _SUMS:
                fixes[name] += part[name]
            if part["depth"] is None:
                continue
            if part["ends"]:
                digest.update(("," * any_end + part["ends"]).encode())
                any_end = True
            node = part if node is None or part["conv_id"] < node["conv_id"] else node
        row = {**node, **fixes, "ends_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist([row], _arrow(_OUTER))


def prefix_tree(conversations: DataFrame, all_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations.

    ``conversations`` has ``conv_id, turn, role, text`` by turn; ``all_ids`` names conversations that may
    have no turn at all (column ``conv_id``).  Returns ``conv_id`` (the smallest member), ``depth`` (turns in
    the sequence, 0 for the root), ``parent_conv_id`` (the parent's smallest member, null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below and including this one),
    ``saved_tokens`` (words that need not be read again if each node below and including this one is read
    once) and ``ends_sha256`` (digest of the members that end here: their ids in order, joined by commas).

    Turns are ordered by ``turn``, null first; turns that are equal in it come in a fixed order, and
    repeated rows are turns of their own.  Null roles and texts are empty; rows without a ``conv_id`` belong
    to no conversation and are left out; other columns are ignored.  Without conversations there
    is no node.  Turns are compared by 64-bit hashes.  The ids of one conversation, 16 bytes a turn, must
    fit in a task; texts and groups of equal conversations may be of any size.
    """
    spark = conversations.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.greatest(F.xxhash64(role, text), F.lit(END + 1)).alias("id"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    turns = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("t"))
    if all_ids is not None:
        turns = turns.unionByName(all_ids.filter("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    lists = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    lists = stored(spark, lists.select("conv_id", F.col("t.id").alias("ids"), F.col("t.words").alias("words")), "turn_ids")

    n_turns = lists.agg(F.sum(F.size("ids"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-n_turns // shard_turns))
    parts = lists.repartitionByRange(shards, "ids", "conv_id").mapInArrow(_tree_of_shard, _PARTS)
    parts = stored(spark, parts, "tree_parts")

    # One row per shard, so that a single task can line them up.
    before = F.lag("last").over(Window.orderBy("shard"))
    pairs = parts.filter("first is not null").select("shard", "first", "first_words", before.alias("before")).filter("before is not null")
    nodes = parts.filter("first is null")
    outer = nodes.filter("key is not null").drop("first", "first_words", "last", "ends_sha256").unionByName(
        pairs.mapInArrow(_counted_twice, _FIXES), allowMissingColumns=True)
    outer = stored(spark, outer.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_joined_parts, _OUTER), "outer_nodes")

    found = outer.unionByName(nodes.filter("key is null").select(outer.columns))
    above = outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    return found.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), *_SUMS, "ends_sha256")
