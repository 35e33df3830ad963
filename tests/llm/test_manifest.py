"""Manifest proofs against a tree that is built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starhouse.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def path(tree, i):
    """Each level's run without the node itself, and the node's place in it."""
    for nodes in tree[:-1]:
        run = nodes[i // 16 * 16:i // 16 * 16 + 16]
        yield run[:i % 16] + run[i % 16 + 1:], i % 16
        i //= 16


def expected(rows, received):
    leaves = {}
    for r in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        leaves.setdefault(r[3], []).append(r)
    trees = [levels([leaf(r, r[1]) for r in group]) for group in leaves.values()]
    top = levels([t[-1][0] for t in trees])
    for s, group in enumerate(leaves.values()):
        for i, r in enumerate(group):
            around = [*path(trees[s], i), *path(top, s)]
            folded = leaf(r, received(r))
            for siblings, place in around:
                folded = digest(*siblings[:place], folded, *siblings[place:])
            yield (r[0], leaf(r, r[1]), trees[s][-1][0], top[-1][0], digest(*[d for siblings, _ in around for d in siblings]), folded, folded == top[-1][0])


@pytest.mark.parametrize("block", [4096, 7, 100])
def test_proofs_match_a_tree_in_one_piece(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    # Many sources of one or two rows, one of several levels, ids and sources that are missing, and repeated rows.
    rows = [(i, f"Text {i} é", "en", "large", i, 0) for i in range(300)] + [(i, None if i % 3 else "", None, f"s{i % 25}", None, 0) for i in range(40)]
    rows += [(None, "No id", "de", None, 1, 0), (5, "Same", "de", "é", 1, 0), (5, "Same", "de", "é", 1, 0), (5, "Other", "de", "é", 1, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.prove_documents(docs, F.when(F.col("doc_id") % 4 == 1, F.lower("text")).otherwise(F.col("text")))
    received = lambda r: r[1].lower() if r[1] and r[0] is not None and r[0] % 4 == 1 else r[1]
    got = found.select("row.doc_id", *found.columns[1:]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows, received), key=str)


def test_one_document_is_the_root_and_an_empty_table_has_none(spark):
    one = manifest.prove_documents(spark.createDataFrame([(1, "A", "en", "s", 1, 0)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified
    assert one.proof_sha256 == digest()
    assert manifest.prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []
