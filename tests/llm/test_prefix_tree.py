"""The tree of shared beginnings against one built conversation by conversation. All turns are made up for the tests."""

import hashlib
import random

import pytest

from transit_dwh.llm.prefix_tree import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def tree_of(conversations):
    members, texts = {}, {(): 0}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
            if depth:
                texts[tuple(turns[:depth])] = len(turns[depth - 1][1].encode())
    rows = []
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        childless = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(m) == len(node) + 1 for m in below), len(childless),
            sum((len(members[m]) - 1) * texts[m] for m in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def stored_turns(conversations):
    return [
        (conv, None if turn == 0 else turn, role or None, text or None, "clash")
        for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)
    ]


@pytest.mark.parametrize("batch", [10000, 3, 1])
def test_nodes_match_a_tree_built_one_by_one(spark, batch):
    rng = random.Random(batch)
    spoken = [("user", "hi"), ("bot", "hi"), ("user", "é ü"), ("", ""), ("user", "")]
    conversations = {i: [rng.choice(spoken[: 2 + i % 4]) for _ in range(rng.randrange(6))] for i in range(120)}
    conversations |= {i: [("user", "hi"), ("bot", "ok")] for i in range(200, 240)}
    conversations[300] = [("user", "hi")] * 400
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(stored_turns(conversations), SCHEMA).repartition(5)
        ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
        found = [tuple(r) for r in prefix_nodes(turns, ids).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(found, key=str) == tree_of(conversations)


def test_without_conversations_there_is_no_node(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_nodes(empty).count() == 0


def test_only_conversations_without_turns(spark):
    rows = prefix_nodes(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in rows] == [(2, 0, None, 2, 0, 1, 0)]
    assert rows[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
