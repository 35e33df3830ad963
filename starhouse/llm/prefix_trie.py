"""Shared openings of conversations, found in adaptive radix trees.

Every turn gets an id of fixed width from its role and text, so a conversation is
a string of bytes, its key. Equal conversations are one key. Keys are sorted
across the cluster, and each task builds radix trees over neighbouring ones. A
tree branches on single bytes, but only depths at the end of a turn id stand for
a shared opening.

An opening that reaches over the ends of a tree appears in several. All figures
are therefore sums or minima: a tree knows how much of its first key the key
before it has already covered, and counts only what is new.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.frames import saved
from starhouse.llm.hashing import pieces

WIDTH = 16  # bytes of a turn id
_TREE_BYTES = 1 << 20  # key bytes in one tree
_SPACELESS = r"[^\x20\x09-\x0D]+"


class _Few:
    """Up to 4 or 16 children beside their bytes, in order."""

    __slots__ = ("bytes", "nodes", "room")

    def __init__(self):
        self.bytes, self.nodes, self.room = bytearray(), [], 4

    def find(self, byte: int) -> _Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: _Node) -> _Few | _Indexed:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            if self.room == 16:
                return _Indexed(self).put(byte, node)
            self.room = 16
        at = bisect(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[_Node]:
        return iter(self.nodes)


class _Indexed:
    """Up to 48 children, found through one place per byte value."""

    __slots__ = ("places", "nodes")

    def __init__(self, few: _Few):
        self.places, self.nodes = bytearray(256), list(few.nodes)
        for place, byte in enumerate(few.bytes, 1):
            self.places[byte] = place

    def find(self, byte: int) -> _Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: _Node) -> _Indexed | _Full:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            return _Full(self).put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[_Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class _Full:
    """A child for every byte value."""

    __slots__ = ("nodes",)

    def __init__(self, indexed: _Indexed):
        self.nodes = [indexed.find(byte) for byte in range(256)]

    def find(self, byte: int) -> _Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: _Node) -> _Full:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[_Node]:
        return (node for node in self.nodes if node is not None)


class _Node:
    """The bytes since the parent, the key that ends here (-1: none), any key that passes, and the children."""

    __slots__ = ("path", "key", "sample", "children")

    def __init__(self, path: bytes, key: int, sample: int):
        self.path, self.key, self.sample, self.children = path, key, sample, _Few()


def _common(a: bytes, b: bytes) -> int:
    """The length of the common beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def build_tree(keys: list[bytes]) -> _Node:
    """The radix tree of different ``keys``; nodes name them by position."""
    root = _Node(b"", -1, 0)
    for i, key in enumerate(keys):
        node, above, at = root, None, 0
        while True:
            same = _common(key[at:at + len(node.path)], node.path)
            if same < len(node.path):
                upper = _Node(node.path[:same], -1, node.sample)
                node.path = node.path[same:]
                upper.children = upper.children.put(node.path[0], node)
                above.children = above.children.put(upper.path[0], upper)
                node = upper
            at += same
            if at == len(key):
                node.key = i
                break
            below = node.children.find(key[at])
            if below is None:
                node.children = node.children.put(key[at], _Node(key[at:], i, i))
                break
            above, node = node, below
    return root


_OPENING = "node binary, parent binary, depth long, least long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _openings(keys: list[bytes], least: list[int], copies: list[int], words: list[list[int]], known: int, extends: bool) -> pa.RecordBatch:
    """The shared openings of sorted ``keys``; ``known`` turns of the first are in an earlier key too (-1: there is none).

    ``extends`` tells that this earlier key is the whole beginning of the first one, and so no leaf.
    """
    names, parents, depths, size, firsts, ends, leaves, price = [], [], [], [], [], [], [], []
    stack = [(build_tree(keys), -1, 0, md5())]
    while stack:
        node, above, start, digest = stack.pop()
        end = start + len(node.path)
        key = keys[node.sample]
        for depth in range(start // WIDTH + 1 if names else 0, end // WIDTH + 1):
            if depth:
                digest = digest.copy()
                digest.update(key[(depth - 1) * WIDTH:depth * WIDTH])
            names.append(digest.digest())
            parents.append(above)
            above = len(names) - 1
            depths.append(depth)
            price.append(words[node.sample][depth - 1] if depth else 0)
            size.append(0)
            firsts.append(None)
            leaves.append(0)
            ends.append(0)
        if node.key >= 0:
            size[above], firsts[above] = copies[node.key], least[node.key]
            leaves[above] = int(next(iter(node.children), None) is None)
        stack.extend((child, above, end, digest) for child in reversed(list(node.children)))
    new = [i > known for i in range(len(names))]
    if extends:
        leaves[known] -= 1
    gain = [0] * len(names)
    for i in range(len(names) - 1, -1, -1):
        gain[i] += (size[i] - new[i]) * price[i]
        p = parents[i]
        if p >= 0:
            size[p] += size[i]
            firsts[p] = firsts[i] if firsts[p] is None else min(firsts[p], firsts[i])
            leaves[p] += leaves[i]
            gain[p] += gain[i]
            ends[p] += new[i]
    above = [names[p] if p >= 0 else None for p in parents]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.binary()), pa.array(above, pa.binary()), *(pa.array(c, pa.int64()) for c in (depths, firsts, size, ends, leaves, gain))],
        [c.split()[0] for c in _OPENING.split(", ")])


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Openings of one partition of sorted keys, tree by tree."""
    last = None
    for batch in batches:
        keys = [k.as_py() for k in batch["key"]]
        least, copies, words = (batch[c].to_pylist() for c in ("least", "copies", "words"))
        for a, b in pieces(np.cumsum([0, *map(len, keys)]), _TREE_BYTES):
            if last is None:
                known, extends = batch["known"][0].as_py(), batch["extends"][0].as_py()
            else:
                known, extends = _overlap(last, keys[a])
            yield _openings(keys[a:b], least[a:b], copies[a:b], words[a:b], known, extends)
            last = keys[b - 1]


def _overlap(before: bytes | None, key: bytes) -> tuple[int, bool]:
    """Turns that ``key`` shares with the key before it (-1: there is none), and whether they are all of that key."""
    if before is None:
        return -1, False
    known = _common(before, key) // WIDTH
    return known, known * WIDTH == len(before)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_overlap(before.as_py(), key.as_py()) for before, key in zip(batch["before"], batch["first"])]
        yield pa.RecordBatch.from_arrays(
            [batch["part"], pa.array([k for k, _ in found], pa.int64()), pa.array([e for _, e in found], pa.bool_())], ["part", "known", "extends"])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as text, so that a node with very many takes few rows."""
    for batch in batches:
        runs = []
        for node, conversation in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if not runs or runs[-1][0] != node:
                runs.append((node, conversation, []))
            runs[-1][2].append(str(conversation))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in runs], pa.binary()), pa.array([r[1] for r in runs], pa.int64()), pa.array([",".join(r[2]) for r in runs], pa.string())],
            ["node", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its sorted rows, held in memory one batch at a time."""
    def table(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])

    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == current:
                digest.update(f",{ids}".encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, sha256(ids.encode())
        yield table(done)
    if current is not None:
        yield table([(current, digest.hexdigest())])


def shared_openings(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all openings of the conversations, one row per node.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id``s, which have no turns. A node
    is a distinct sequence of first turns and is named by the least conversation
    that begins with it (``conv_id``) and its ``depth``. ``n_convs`` counts these
    conversations, ``n_children`` the different next turns and ``n_leaves`` the
    openings below that nothing continues. ``saved_tokens`` are the words that
    need not be processed again if the node and all below are computed once.
    ``ends_sha256`` is a digest of the ids that end here, in order.

    Turns without a number come first; of equal numbers the order is fixed but
    arbitrary. A null role or text is empty. Messages without a ``conv_id``
    belong to no conversation. A conversation's turn ids, 16 bytes each, have to
    fit in memory. Empty tables give no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary")).alias("id"),
        F.regexp_count(text, F.lit(_SPACELESS)).alias("words")).alias("said"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.col("said")
    keys = saved(turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.unhex(F.array_join(said["id"], "")).alias("key"), said["words"].alias("words")), "conversation-keys")

    ranged = keys.groupBy("key", "words").agg(F.min("conv_id").alias("least"), F.count("*").alias("copies")).repartitionByRange("key").sortWithinPartitions(
        "key").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per partition.
    edges = ranged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "part", "first", F.lag("last").over(Window.orderBy("part")).alias("before")).mapInArrow(_overlaps, "part int, known long, extends boolean")
    grown = ranged.join(F.broadcast(edges), "part").mapInArrow(_grow_trees, _OPENING)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = saved(grown.groupBy("node", "parent", "depth").agg(F.min("least").alias("conv_id"), *sums), "openings")

    ended = keys.select(F.unhex(F.md5("key")).alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _join_ids, "node binary, first long, ids string")
    ends = ended.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_ids, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
