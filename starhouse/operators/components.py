"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of an edge; a component is named by its least node.

    ``edges`` has two columns of one sortable type. Edges are rewired towards
    lower neighbours in alternating large-star and small-star rounds until each
    component is one star. The number of rounds grows with the logarithm of the
    longest chain, and the number of edges never grows. Every round is
    checkpointed. Edges with a null end and loops are ignored.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    while True:
        # A finished star has one lower neighbour per node, and none for the centre.
        ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            links.select("lower", F.lit(0), F.lit(1)))
        open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if open_nodes.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty():
            return links.unionAll(links.select("lower", "lower").distinct()).toDF("node", "component")
        both = links.unionAll(links.select("lower", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("lower")).alias("least"))
        large = both.where("lower > node").join(least, "node").select(F.col("lower").alias("node"), F.col("least").alias("lower")).distinct()
        least = large.groupBy("node").agg(F.min("lower").alias("least"))
        small = large.join(least, "node").where("lower > least").select("lower", "least").unionAll(least)
        links = small.toDF("node", "lower").distinct().checkpoint()
