"""Tree of shared beginnings against a count over all prefixes of made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from telmart.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def counted(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, from a dictionary of every prefix."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for k in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:k])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in m if len(talks[c]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: shared beginnings, 60 copies of one chat, long ones, an empty turn, none at all."""
    draw, made = random.Random(5), {}
    for conv in range(300):
        turns = [(draw.choice(["user", "assistant"]), "word " * draw.randrange(3)) for _ in range(draw.randrange(1, 6))]
        made[conv * 7] = turns
    for conv in range(60):
        made[5000 + conv] = [("user", "hello there"), ("assistant", "good day")]
    for conv in range(4):
        made[9000 + conv] = [("user", f"step {k}") for k in range(70)] + [("user", f"end {conv // 2}")] * (conv + 1)
    made[9999] = []
    return made


def rows_of(spark, talks):
    rows = [(c, k, r, t, "x") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("shard_turns", [500_000, 40])
def test_tree_equals_count_of_all_prefixes(spark, talks, shard_turns):
    found = prefix_tree(*rows_of(spark, talks), shard_turns=shard_turns).collect()
    wanted = counted(talks)
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (1, 0, "user", "a  b", "x"), (None, 0, "user", "lost", "x"),
            (2, 0, "", "", "x")]
    talks = {1: [("", ""), ("", ""), ("user", "a  b")], 2: [("", "")]}
    assert {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == counted(talks)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
