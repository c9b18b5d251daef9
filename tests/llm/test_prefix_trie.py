"""The conversation trie against one built by hand.  All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewstats.llm import jobs, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def made_up_turns():
    """Many conversations with few different turns, a third of them equal; some rows are null or repeated."""
    rng = random.Random(1)
    rows = []
    for conv_id in range(300):
        same = conv_id % 3 == 0
        for turn in range(4 if same else rng.randrange(7)):
            text = "hello" if same else rng.choice(["hello", "a", "bb", "", None])
            rows.append((conv_id, turn if turn else None, "user" if turn % 2 else None, text, "clash"))
    return rows + [(7, 1, "user", "a", "clash")] * 2 + [(None, 1, "user", "a", "clash"), (999, None, None, None, None)]


def built_by_hand(sequences):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[node]]
        ends = ",".join(str(c) for c in sorted(members[node]) if sequences[c] == node)
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        nodes[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(nodes.values(), key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie_equals_one_built_by_hand(spark, partitions):
    rows = made_up_turns()
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in own.items()}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        lists = prefix_trie.turn_lists(spark.createDataFrame(rows, SCHEMA))
        found = sorted((tuple(r) for r in prefix_trie.prefix_trie(lists).collect()), key=str)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == built_by_hand(sequences)


def test_shared_start_takes_turns_of_the_head(spark):
    turns = [(100, i, "r", f"h{i}", None) for i in range(2)] + [(c, i, "r", f"{c}-{i}", None) for c in (101, 203) for i in range(4)]
    lists = prefix_trie.turn_lists(spark.createDataFrame(turns, SCHEMA))
    conv_id = F.col("conv_id")
    branched = prefix_trie.with_shared_start(lists, conv_id - conv_id % 100, F.lit(3), longest=5)
    found = {r.conv_id: [t.key for t in r.turns] for r in branched.collect()}
    own = {r.conv_id: [t.key for t in r.turns] for r in lists.collect()}
    assert found == {100: own[100], 101: own[100] + own[101][3:], 203: own[203][3:]}


def test_odd_and_empty_tables(spark, odd_tables):
    assert jobs.build_conversation_trie(spark, odd_tables).where("depth = 0").count() == 1
    assert prefix_trie.prefix_trie(prefix_trie.turn_lists(spark.createDataFrame([], SCHEMA))).count() == 0
