"""The tree of shared conversation beginnings against plain Python, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from aqflow.llm.prefix_tree import conversation_tree, digest_turns, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, place string"


def expected(conversations):
    """Nodes by (smallest member, depth), from {conv_id: ((role, text), ...)}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children = {turns: sum(len(o) == len(turns) + 1 and o[:-1] == turns for o in members) for turns in members}
    rows = {}
    for turns, convs in members.items():
        below = [o for o in members if o[:len(turns)] == turns]
        ends = sorted(c for c in convs if len(conversations[c]) == len(turns))
        rows[min(convs), len(turns)] = (
            min(members[turns[:-1]]) if turns else None, len(convs), children[turns],
            sum(not children[o] for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return rows


def by_name(nodes):
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                                    r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: few different turns, many repeated wholly, one long, one with 1 turn."""
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "hé\n"), ("assistant", ""), ("", "hi"), ("us", "erhi")]
    made = {n: tuple(rng.choice(turns) for _ in range(rng.randrange(1, 6))) for n in range(5, 200)}
    return made | {n: (turns[0],) for n in range(200, 260)} | {300: tuple(turns * 60), -4: (turns[0],)}


@pytest.mark.parametrize("rows_in_batch", [3, 10_000])
def test_tree_equals_plain_python(spark, conversations, rows_in_batch):
    rows = [(conv, at if at else None, role or None, text or None, "x", None)
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_batch)
    try:
        nodes = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(4))
        assert by_name(nodes) == expected(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "", "")], SCHEMA)
    rows = digest_turns(turns).unionByName(spark.createDataFrame(
        [(7, None), (3, [])], "conv_id bigint, turns array<struct<digest: binary, chars: int>>"))
    assert by_name(prefix_tree(rows)) == expected({1: (("user", "a"),), 7: (), 3: ()})


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(None, 0, "user", "a", "", "")] + [(1, 0, "user", "a", "", "")] * 2, SCHEMA)
    assert by_name(conversation_tree(twice)) == expected({1: (("user", "a"),) * 2})
