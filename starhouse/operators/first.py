"""First-wins selection per key.

``first_by`` keeps, per key, the values of the row with the lowest ordering
column. It is an aggregation, not a window: each map task pre-aggregates its
rows before the shuffle, so a key holding a third of all rows still sends
only one partial row per task across the network and never lands whole in
one task. One ``min_by`` per value column keeps fixed-width buffers eligible
for the hash aggregate; rows that tie on the ordering column must be
identical (true for ``seq`` and ``master_seq``), so the columns stay aligned.

``min_by`` over text makes Spark sort its whole input. ``first_variant`` avoids
that for tables in which a key has few different values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: ``values`` of the row with the lowest ``order``.

    Returns the key columns followed by ``values``; ``order`` may be one of
    the values (its minimum is then returned).
    """
    aggs = [F.min(order).alias(v) if v == order else F.min_by(F.col(v), F.col(order)).alias(v)
            for v in values]
    return df.groupBy(*keys).agg(*aggs).select(*keys, *values)


def first_variant(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """As ``first_by``, for text values of which each key has few.

    The rows are first hash-aggregated to the lowest ``order`` per key and
    values, so only the different spellings are left to choose from.
    """
    return first_by(df.groupBy(*keys, *values).agg(F.min(order).alias(order)), keys, order, values)
