"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablewright.llm.prefix_trie import prefix_trie


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """(depth, smallest member) -> parent's smallest member, members, children, leaves, saved bytes, ends."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].add(conv)
    out = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        out[len(prefix), min(convs)] = (min(members[prefix[:-1]]) if prefix else None, len(convs),
                                        sum(len(p) == len(prefix) + 1 for p in below), leaves, saved, ends[prefix])
    return out


@pytest.mark.parametrize("block", [4, 1024])
def test_trie_equals_dictionary_of_prefixes(spark, block):
    rng = random.Random(3)
    # Made-up chat turns: few distinct ones, so that many conversations begin alike.
    said = [("user", "hi"), ("user", ""), ("assistant", "é ü"), ("a", "b:c"), ("a:b", "c"), ("", "xx")]
    conversations = {c: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 21]))] for c in range(-20, 60)}
    for c in range(100, 120):
        conversations[c] = conversations[c - 110][:rng.randrange(1, 5)]
    conversations |= {200: [], 201: [], 202: [said[0]] * 37, 203: [said[0]] * 36 + [said[2]]}
    rows = [(c, t if t else None, role or None, text or None, "k") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "k"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, name string").selectExpr("*", "1 AS block", "2 AS conv")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie(turns, ids, block=block)
    ended = defaultdict(set)
    for r in ends.collect():
        ended[r.node, r.depth].add(r.conv_id)
    got = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ended[r.node, r.depth])
           for r in nodes.collect()}
    assert got == brute_trie(conversations)


def test_empty_table_has_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0
