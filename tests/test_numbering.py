"""Distributed numbering and supplier grouping against brute-force versions."""

import random

from pyspark.sql import functions as F

from starhouse.operators.numbering import number_rows
from starhouse.operators.suppliers import supplier_identity_groups


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None, "B", "é"])) for _ in range(500)]
    rows = sorted(set(rows), key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    df = spark.createDataFrame(rows, "k long, s string").repartition(7)
    numbered = number_rows(df, [F.col("k").asc(), F.col("s").asc_nulls_first()], "n")
    got = sorted((r.n, r.k, r.s) for r in numbered.collect())
    assert [(n, k, s) for n, k, s in got] == [(i + 1, k, s) for i, (k, s) in enumerate(rows)]


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = {i for i, _ in pairs}
    for i, name in pairs:
        find(("id", i))
        if name is not None:
            a, b = find(("id", i)), find(("name", name))
            if a != b:
                parent[a] = b
    members = {}
    for i in ids:
        members.setdefault(find(("id", i)), []).append(i)
    return {i: (min(members[find(("id", i))]), len(members[find(("id", i))])) for i in ids}


def test_identity_groups_match_union_find(spark):
    rng = random.Random(3)
    names = [f"n{j}" for j in range(12)] + [None]
    pairs = [(rng.randint(1, 30), rng.choice(names)) for _ in range(40)]
    # A long chain: ids 100..110 linked pairwise through names c0..c9.
    pairs += [(100 + j, f"c{j}") for j in range(10)] + [(101 + j, f"c{j}") for j in range(10)]
    master_first = spark.createDataFrame(
        [(i, p, n, k) for k, (i, n) in enumerate(pairs) for p in [k]],
        "supplier_id long, product_id long, supplier_name string, master_seq long")
    got = {r.SupplierID: (r.group_id, r.group_size) for r in supplier_identity_groups(master_first).collect()}
    assert got == _union_find_groups(pairs)
