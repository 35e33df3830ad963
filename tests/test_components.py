"""Connected components and the supplier groups built on them."""

import random

from starhouse.operators.components import connected_components
from starhouse.operators.suppliers import supplier_identity_groups


def test_long_chain_is_one_group(spark):
    """Supplier i shares a name with supplier i + 1, over a thousand links."""
    rows = [(i, f"name {j}") for i in range(1001) for j in (i, i + 1)]
    random.Random(1).shuffle(rows)
    groups = supplier_identity_groups(spark.createDataFrame(rows, "supplier_id long, supplier_name string")).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {(0, 1001)}
    assert len(groups) == 1001


def test_components_of_a_random_graph(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(None, 1), (5, 5)]
    root = list(range(300))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        if a is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    linked = {x for a, b in edges if a is not None and a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((i, find(i)) for i in linked)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
