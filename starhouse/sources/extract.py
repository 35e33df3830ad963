"""Incremental extract of the sales feed into a landing folder.

Each extract copies the lines above a high-water ``seq`` (each seq once)
into its own slice folder, ``<landing>/slice_from_<mark>``, named by the mark
it started from, then appends the new mark to ``<landing>/_extract_state``.
A run stopped after the slice but before the state write repeats the same
slice on restart and overwrites it, so consecutive extracts cover every seq
exactly once. The ``seq`` filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.session import path_exists

STATE_FOLDER = "_extract_state"
STATE_SCHEMA = "from_seq long, to_seq long, rows long"


def high_water_mark(spark: SparkSession, landing: str) -> int | None:
    """The largest seq extracted into ``landing`` so far, or None."""
    state = f"{landing.rstrip('/')}/{STATE_FOLDER}"
    if not path_exists(spark, state):
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(state).agg(F.max("to_seq")).first()[0]


def slice_path(landing: str, high_water: int | None) -> str:
    mark = "start" if high_water is None else str(high_water)
    return f"{landing.rstrip('/')}/slice_from_{mark}"


def extract_slice(spark: SparkSession, feed: DataFrame, landing: str,
                  high_water: int | None = None, resume: bool = True, up_to: int | None = None) -> DataFrame:
    """Copy feed lines with seq above the mark, and at most ``up_to``, into a new slice; return the slice.

    With ``resume`` and no explicit ``high_water``, the mark is read from the
    landing folder's state. Rows are written range-partitioned and sorted by
    seq, so each file holds one seq range. Rows sharing a seq are copies, so
    keeping distinct rows keeps each seq once.
    """
    if high_water is None and resume:
        high_water = high_water_mark(spark, landing)
    rows = feed if high_water is None else feed.where(F.col("seq") > F.lit(high_water))
    rows = rows if up_to is None else rows.where(F.col("seq") <= F.lit(up_to))
    target = slice_path(landing, high_water)
    # Range partitioning on seq also clusters the copies of a seq, so the
    # de-duplication runs inside the same partitions: one shuffle in all.
    (rows.repartitionByRange("seq").distinct().sortWithinPartitions("seq")
     .write.mode("overwrite").parquet(target))
    written = spark.read.schema(S.TXN_FEED).parquet(target)
    stats = written.agg(F.max("seq").alias("to_seq"), F.count(F.lit(1)).alias("rows")).first()
    if stats["rows"]:
        spark.createDataFrame([(high_water, stats["to_seq"], stats["rows"])], STATE_SCHEMA) \
            .write.mode("append").parquet(f"{landing.rstrip('/')}/{STATE_FOLDER}")
    return written


def landed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """All slices of a landing folder as one batch DataFrame."""
    return spark.read.schema(S.TXN_FEED).parquet(f"{landing.rstrip('/')}/slice_from_*")
