"""Consecutive numbering of rows in a global order without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task. Here rows are range-partitioned and sorted on the order columns, each
row takes its position within its partition from
``monotonically_increasing_id`` (consecutive within a partition), and the
partition's offset comes from a prefix sum over per-partition counts: a table
with one row per partition, bounded by the partition count rather than the
data, which is safe to broadcast. The numbered rows are checkpointed first so
that both uses see the same partitioning even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... in ascending ``order`` across all partitions.

    Rows that tie on ``order`` get distinct consecutive numbers in an
    unspecified order.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)
    ).drop("_part", "_local", "_offset")
