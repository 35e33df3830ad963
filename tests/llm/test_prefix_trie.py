"""Shared openings of conversations against a dictionary of all openings."""

import random
from hashlib import sha256

import pytest

from starhouse.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def openings(conversations):
    """Node rows by brute force; ``conversations`` maps an id to its (role, text) turns."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("tree_bytes", [1 << 20, 40])
def test_openings_match_brute_force(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(prefix_trie, "_TREE_BYTES", tree_bytes)
    rng = random.Random(5)
    # Made-up chats: few different turns, so that openings are shared, some whole conversations repeat, one is long.
    said = [("user", f"question {i} of many") for i in range(4)] + [("assistant", "yes"), ("", ""), ("user", "")]
    chats = {c: [rng.choice(said) for _ in range(rng.randrange(0, 6))] for c in rng.sample(range(1000), 150)}
    chats[2000] = [said[i % 4] for i in range(300)]
    rows = [(c, None if d == 0 else d, role or None, text or None) for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    messages = spark.createDataFrame([*rows, (None, 1, "user", "nowhere")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie.shared_openings(messages.repartition(3), ids)
    assert sorted((tuple(r) for r in found.collect()), key=str) == openings(chats)


def test_trees_hold_any_number_of_children():
    keys = [bytes([i]) + bytes(15) for i in range(0, 256, 3)]
    for n in (3, 10, 40, len(keys)):
        root = prefix_trie.build_tree(keys[:n])
        assert [node.key for node in root.children] == list(range(n))
        assert root.children.find(1) is None


def test_an_empty_table_has_no_openings(spark):
    assert prefix_trie.shared_openings(spark.createDataFrame([], SCHEMA)).collect() == []
