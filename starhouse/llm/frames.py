"""Handling of the caller's columns, shared by the text operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.session import new_work_dir

# Rows without an id count as having this one, below every real id.
NO_ID = -(2**63)
MOST_TASKS = 20_000
SCREEN_WORDS = 1 << 20  # words of 64 bits in a screen, so that a broadcast one takes some 40 MB at most


def pack(docs: DataFrame, *more) -> DataFrame:
    """``id``, ``text`` and all of the caller's columns in one struct ``row``.

    Working columns then cannot clash with the caller's, whatever they are called.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.col("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        *more,
    )


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts its lineage: later steps read files that survive lost executors.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def screened(df: DataFrame, columns: list[Column], keys: DataFrame, among: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``columns`` may equal a row of ``keys``; with ``among=False`` the others, which surely equal none.

    The keys are folded into a bitmap of bounded size that every task gets, so no row of ``df`` is exchanged. An exact
    join is to follow. With many more keys than bits it has more rows to deal with, but its result is the same.
    """
    place = lambda hashed: F.pmod(hashed, F.lit(64 * SCREEN_WORDS))
    bits = keys.select(place(F.xxhash64(*keys.columns)).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits"))
    mine = place(F.xxhash64(*columns))
    hit = (F.shiftright(mine, 6) == bits["word"]) & (F.getbit(bits["bits"], (mine % 64).cast("int")) == 1)
    return df.join(F.broadcast(bits), hit, "left_semi" if among else "left_anti")


def batches_for(docs: DataFrame, size: int) -> int:
    """How many batches of about ``size`` bytes of text the table makes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / size))


def dealt(df: DataFrame, batches: int) -> DataFrame:
    """``df`` with the rows of each ``batch`` in one task; beyond ``MOST_TASKS`` batches, tasks take several in turn.

    The number of tasks then no longer grows with the table, and memory is still bounded by a batch.
    """
    return df.repartition(min(batches, MOST_TASKS), "batch")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
