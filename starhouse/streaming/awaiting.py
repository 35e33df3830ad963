"""Streamed sales lines that wait for their product to be listed.

Two streams run independently: one keeps the lines that no master row matches,
the other the listings that master changes bring. Every micro-batch writes a
folder of its own, which a replay after a stop overwrites, so nothing is lost or
kept twice. What became of a line follows from both stores alone, whichever
stream was ahead and however they were cut into batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions.parsing import sales_amount
from starhouse.operators.cleanse import master_rows
from starhouse.operators.lines import classify_lines
from starhouse.session import path_exists

_LINES = "seq long, product_id long, quantity int, landed_at timestamp"
_LISTINGS = "product_id long, master_seq long, price double, listed_at timestamp"


class WaitingLines:
    """Unmatched lines and listings under one root folder, filled by two streams."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def collect_lines(self, lines: DataFrame, master_for_chunk: Callable[[], DataFrame]) -> StreamingQuery:
        """Keep the lines of a stream that are loadable but for a master row."""
        def unmatched(chunk: DataFrame) -> DataFrame:
            return classify_lines(chunk, master_for_chunk()).where("reject_reason = 'no_master'").select(
                "seq", F.col("product_id_num").alias("product_id"), F.col("quantity").cast("int"), "landed_at")
        return self._keep(lines, "lines", unmatched)

    def collect_listings(self, changes: DataFrame) -> StreamingQuery:
        """Keep the listings of a stream of master changes."""
        return self._keep(changes, "listings", lambda chunk: master_rows(chunk).select(
            "product_id", "master_seq", "price", F.col("changed_at").alias("listed_at")))

    def _keep(self, stream: DataFrame, name: str, rows: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
        def write(chunk: DataFrame, batch_id: int) -> None:
            rows(chunk).write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.root}/{name}_checkpoint").trigger(availableNow=True).start()

    def _read(self, name: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").drop("batch")

    def settle(self, max_wait: dt.timedelta, now: dt.datetime | None = None) -> DataFrame:
        """One row per line whose product was not listed when it landed, with what became of it.

        The ``outcome`` is 'accepted', with ``Sales`` at the price listed, or
        'bad_price' if a listing came within ``max_wait``, else 'no_master'. With
        ``now``, both streams go on, and lines that may still be listed are 'waiting'.
        """
        # A line only waits if no change came before it, so the first listing of a product serves all its lines.
        first = self._read("listings", _LISTINGS).groupBy("product_id").agg(
            F.min(F.struct("listed_at", "master_seq", "price")).alias("first")).select("product_id", "first.*")
        lines = self._read("lines", _LINES).distinct().join(first, "product_id", "left").where(
            F.col("listed_at").isNull() | (F.col("listed_at") > F.col("landed_at")))
        wait = F.make_dt_interval(secs=F.lit(max_wait.total_seconds()).cast("decimal(18,6)"))
        in_time = F.col("listed_at") <= F.col("landed_at") + wait
        missing = F.lit("no_master") if now is None else F.when(F.col("landed_at") + wait < F.lit(now), "no_master").otherwise("waiting")
        found = lambda column: F.when(in_time, column)
        return lines.select(
            "seq", F.col("product_id").alias("ProductID"), "landed_at",
            F.when(in_time & F.col("price").isNotNull(), "accepted").when(in_time, "bad_price").otherwise(missing).alias("outcome"),
            found(F.col("master_seq")).alias("master_seq"), found(F.col("listed_at")).alias("listed_at"),
            found(sales_amount("quantity", "price")).alias("Sales"))
