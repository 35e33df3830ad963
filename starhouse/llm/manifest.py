"""Merkle manifest of a dataset, and proofs for all its documents at once.

The rows of each source, in the order of their ids, are the leaves of a tree in
which up to 16 neighbours share a parent; the roots of the sources are in turn
the leaves of the tree that yields the root of the dataset.

Documents are proven in blocks of neighbouring leaves. What a block cannot derive
from its own leaves are the few nodes beside its two ends on each level. These
are listed by their coordinates (tree, level and index), fetched once for the
whole block, and shared by the proofs of all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import empty, saved
from starhouse.operators.numbering import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = 4096  # leaves proven together


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of all fields, each after its length in bytes; a null is a dash."""
    spelled = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in spelled]), 256)


def _interior(leaves: DataFrame, most: int) -> DataFrame:
    """All nodes above ``leaves`` (``tree``, ``size``, ``index``, ``digest``), with their ``level``; ``most`` is the largest size."""
    levels, nodes = [], leaves
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        nodes = saved(nodes.where("size > 1").groupBy(
            "tree", (F.expr("(size - 1) div 16") + 1).alias("above"), F.expr("index div 16").alias("run")).agg(
            F.sha2(F.array_join(run["digest"], ""), 256).alias("digest")).select(
            "tree", F.col("above").alias("size"), F.col("run").alias("index"), "digest"), "manifest-level")
        levels.append(nodes.withColumn("level", F.lit(len(levels) + 1)))
        most = (most - 1) // 16 + 1
    return reduce(DataFrame.unionByName, levels) if levels else empty(leaves.sparkSession, "tree long, size long, index long, digest string, level int")


def _missing(spans: DataFrame) -> DataFrame:
    """Coordinates of the nodes that a block needs besides those above its own leaves.

    ``spans`` has per ``block`` and ``tree`` its ``first`` and ``last`` leaf and the ``size`` of the tree.
    """
    levels = spans.withColumn("level", F.explode(F.expr("filter(sequence(0, 15), l -> shiftleft(1L, 4 * l) < size)"))).selectExpr(
        "block", "tree", "level", "shiftright(first, 4 * level) AS low", "shiftright(last, 4 * level) AS high",
        "shiftright(size - 1, 4 * level) AS end")
    return levels.selectExpr("block", "tree", "level", """explode(filter(
        concat(sequence(low div 16 * 16, low), sequence(high, least(high div 16 * 16 + 15, end))), i -> i < low OR i > high)) AS index""")


def _prover(trees: int):
    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("number")
        tree, index, size, leaf, received = (leaves[c].to_pylist() for c in ("tree", "index", "size", "leaf", "received"))
        nodes = {(n["tree"], n["level"], n["index"]): n["digest"] for n in fetched.to_pylist()}
        nodes.update(((t, 0, i), d) for t, i, d in zip(tree, index, leaf))

        def run(t: int, level: int, i: int, end: int) -> list[str]:
            return [nodes[t, level, j] for j in range(i // 16 * 16, min(i // 16 * 16 + 16, end))]

        def derive(t: int, low: int, high: int, end: int) -> str:
            level = 0
            while end > 1:
                for parent in range(low // 16, high // 16 + 1):
                    nodes[t, level + 1, parent] = _digest(*run(t, level, 16 * parent, end))
                low, high, end, level = low // 16, high // 16, (end - 1) // 16 + 1, level + 1
            return nodes[t, level, 0]

        spans: dict[int, list[int]] = {}
        for t, i, end in zip(tree, index, size):
            spans.setdefault(t, [i, i, end])[1] = i
        for t, span in spans.items():
            nodes[0, 0, t - 1] = derive(t, *span)
        root = derive(0, min(spans) - 1, max(spans) - 1, trees)

        def steps(t: int, level: int, i: int, end: int) -> Iterator[tuple[int, int, int, int]]:
            """The nodes that have siblings, from one node up to the root of the dataset."""
            while t or end > 1:
                if end == 1:
                    t, level, i, end = 0, 0, t - 1, trees
                else:
                    yield t, level, i, end
                    level, i, end = level + 1, i // 16, (end - 1) // 16 + 1

        def siblings(t: int, level: int, i: int, end: int) -> str:
            around = run(t, level, i, end)
            del around[i % 16]
            return "".join(around)

        @cache
        def above(t: int, level: int, i: int, end: int) -> str:
            return "".join(siblings(*step) for step in steps(t, level, i, end))

        def proof(t: int, i: int, end: int) -> str:
            if end == 1:
                return _digest(above(t, 0, 0, 1))
            return _digest(siblings(t, 0, i, end), above(t, 1, i // 16, (end - 1) // 16 + 1))

        def fold(t: int, i: int, end: int, digest: str) -> str:
            for step in steps(t, 0, i, end):
                around = run(*step)
                around[step[2] % 16] = digest
                digest = _digest(*around)
            return digest

        folded = [root if got == own else fold(t, i, end, got) for t, i, end, own, got in zip(tree, index, size, leaf, received)]
        ends = {t: nodes[0, 0, t - 1] for t in spans}
        columns = {"leaf": leaf, "subroot": [ends[t] for t in tree], "root": [root] * len(tree),
                   "proof_sha256": [proof(t, i, end) for t, i, end in zip(tree, index, size)], "folded_root": folded}
        return pa.table([leaves["row"], *(pa.array(c, pa.string()) for c in columns.values()), pa.array([f == root for f in folded], pa.bool_())],
                        names=["row", *columns, "verified"])
    return prove


def prove_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Check a received copy of every document against the manifest of ``docs``.

    ``received`` is the text that arrived, by default the text itself. Returned
    are ``row`` (the caller's columns but the text), the ``leaf`` digest of the
    original row, the ``subroot`` of its source and the ``root`` of the dataset,
    ``proof_sha256``, a digest of the sibling nodes that prove the leaf,
    ``folded_root``, what these give together with the received row, and whether
    that is the root (``verified``).

    Rows without a source or id come first in their order. Rows that agree in
    both are ordered by their digests, so repeated rows are leaves of their own.
    An empty table has no root and gives no rows.
    """
    text = F.col("text")
    digest = lambda text: row_digest(*[F.col(f) for f in FIELDS[:-1]], text)
    leaf = digest(text)
    leaves = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "source", F.col("doc_id").alias("id"), leaf.alias("leaf"),
        (leaf if received is None else F.when(received.eqNullSafe(text), leaf).otherwise(digest(received))).alias("received"))
    block = F.expr(f"(number - 1) div {BLOCK}")
    numbered = saved(number_rows(saved(leaves, "leaves"), [F.col(c) for c in ("source", "id", "leaf")], "number").withColumn("block", block), "numbered-leaves")

    parts = numbered.groupBy("block", "source").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    sources = number_rows(parts.groupBy("source").agg(F.min("first").alias("start"), F.max("last").alias("end")), [F.col("start")], "tree")
    sources = saved(sources.selectExpr("source AS name", "start", "end - start + 1 AS size", "tree"), "sources")
    trees, most = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    spans = saved(parts.join(sources, F.col("source").eqNullSafe(F.col("name"))).selectExpr(
        "block", "source AS name", "tree", "start", "size", "first - start AS first", "last - start AS last"), "spans")
    # A block holds few rows of even the largest source, so no key of this join is hot.
    placed = saved(numbered.join(spans.withColumnRenamed("block", "in_block"), (F.col("block") == F.col("in_block")) & F.col("source").eqNullSafe(F.col("name"))).selectExpr(
        "block", "number", "row", "tree", "size", "number - start AS index", "leaf", "received"), "placed-leaves")

    own = _interior(placed.select("tree", "size", "index", F.col("leaf").alias("digest")), most)
    single = placed.where("size = 1").select("tree", F.col("leaf").alias("digest"))
    roots = single.unionByName(own.where("size = 1").select("tree", "digest")).selectExpr(
        "0L AS tree", f"{trees}L AS size", "tree - 1 AS index", "digest")
    # Leaves that another block may ask for are in a run that reaches into it.
    start = "(number - index % 16 - 1)"
    shared = placed.where(f"{start} div {BLOCK} != ({start} + 15) div {BLOCK}").selectExpr("tree", "0 AS level", "index", "leaf AS digest")
    columns = ["tree", "level", "index", "digest"]
    nodes = shared.unionByName(own.select(columns)).unionByName(roots.withColumn("level", F.lit(0)).select(columns)).unionByName(
        _interior(roots, trees).select(columns))
    above = spans.groupBy("block").agg(F.min("tree").alias("low"), F.max("tree").alias("high")).selectExpr(
        "block", "0L AS tree", "low - 1 AS first", "high - 1 AS last", f"{trees}L AS size")
    fetched = _missing(spans.select("block", "tree", "first", "last", "size").unionByName(above)).join(nodes, columns[:3]).select("block", *columns)
    return placed.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        _prover(trees), f"row {placed.schema['row'].dataType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean")
