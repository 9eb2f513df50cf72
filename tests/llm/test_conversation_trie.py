"""The tree of openings against a plain version that walks every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from salescast.llm.conversation_trie import end_digests, prefix_trie
from salescast.llm.queries import opening_nodes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict) -> dict:
    """(smallest conversation, depth) -> parent, members, children, leaves, saved words, checksum of those that end there."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), saved, hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
    return out


def found(nodes) -> dict:
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in nodes.collect()}


def test_against_all_prefixes(spark):
    # Invented chats over few texts, so that openings and whole conversations recur.
    rng = random.Random(5)
    conversations = {c: [("user" if t % 2 == 0 else "assistant", rng.choice(["a", "b b", "", "c  c\nc"])) for t in range(rng.choice([0, 1, 2, 3, 6]))]
                     for c in rng.sample(range(-500, 5000), 300)}
    conversations |= {c: [("user", "again and again")] for c in range(6000, 7400)}
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = opening_nodes(spark.createDataFrame(rows, SCHEMA), ids)
    assert found(nodes) == plain_trie(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "first", "x"), (1, 0, None, None, None), (1, 0, "user", "b", None), (1, 0, "user", "b", None),
            (None, 1, "user", "of no conversation", None), (2, 5, "user", "first", None), (2, 6, "", "", None)]
    expected = plain_trie({1: [("user", "first"), ("", ""), ("user", "b"), ("user", "b")], 2: [("user", "first"), ("", "")]})
    assert found(opening_nodes(spark.createDataFrame(rows, SCHEMA))) == expected


def test_empty_and_long(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and end_digests(ends).count() == 0
    turns = [("user", "w " * 1_500_000), *[("user", str(i)) for i in range(3000)]]
    rows = [(c, t, *turn, None) for c in (1, 2) for t, turn in enumerate(turns[:3001 - c])]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert nodes.count() == 3001
    assert nodes.where("depth = 0").first().saved_tokens == pytest.approx(1_500_000 + 2998)
