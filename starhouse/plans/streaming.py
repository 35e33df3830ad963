"""Streaming and extract jobs.

The streaming jobs extract the feed table into a landing folder in chunks of
bounded size, stream each into a fresh warehouse under the checkpoint root and
return one of its tables. ``incremental_extract`` takes one such slice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators.cleanse import master_as_of
from starhouse.operators.numbering import number_rows
from starhouse.operators.star import build_star
from starhouse.plans import inputs
from starhouse.plans.warehouse import fresh_warehouse
from starhouse.session import new_work_dir
from starhouse.sources.extract import extract_slice
from starhouse.sources.readers import source_path
from starhouse.streaming.awaiting import WaitingLines
from starhouse.streaming.loader import landing_stream, start_warehouse_stream
from starhouse.warehouse import Warehouse

# Different lines that one streamed chunk may hold.
LINES_PER_CHUNK = 50_000_000
# Ranges of seqs in which a feed's lines are counted to find where its chunks begin.
SEQ_RANGES = 10_000


def incremental_extract(spark: SparkSession, source_dir: str, high_water: int | None = None,
                        landing: str | None = None) -> DataFrame:
    """Copy the lines above ``high_water`` into a landing folder; return them."""
    landing = landing or new_work_dir(spark, "landing")
    return extract_slice(spark, inputs.feed(spark, source_dir), landing, high_water,
                         resume=high_water is None)


def chunk_starts(feed: DataFrame, lines_per_chunk: int) -> list[int]:
    """The lowest seq of every chunk when ``feed`` is cut, in seq order, after each ``lines_per_chunk`` different lines.

    Different lines are first counted per range of seqs; only ranges in which a
    chunk begins are numbered line by line. The driver gets one row per range
    and one number per chunk.
    """
    span = feed.agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.count(F.lit(1)).alias("lines")).first()
    if span.low is None:
        return []
    if span.lines <= lines_per_chunk:
        return [span.low]
    width = (span.high - span.low) // SEQ_RANGES + 1
    seqs = feed.select("seq").distinct().withColumn("seqs", F.floor(F.col("seq") / F.lit(width)))
    before, cut, kept, places = 0, [], 0, []
    for seq_range, lines in sorted(tuple(r) for r in seqs.groupBy("seqs").count().collect()):
        begins = range(-before % lines_per_chunk, lines, lines_per_chunk)
        if begins:
            cut.append(seq_range)
            places += [kept + place + 1 for place in begins]
            kept += lines
        before += lines
    numbered = number_rows(seqs.where(F.col("seqs").isin(cut)).select("seq"), [F.col("seq")], "place")
    return sorted(r.seq for r in numbered.where(F.col("place").isin(places)).select("seq").collect())


def land_chunks(spark: SparkSession, feed: DataFrame, landing: str, lines_per_chunk: int) -> Iterator[None]:
    """Extract ``feed`` into ``landing`` chunk by chunk, each when the caller has dealt with the one before."""
    starts = chunk_starts(feed, lines_per_chunk)
    for low, following in zip(starts, [*starts[1:], None]):
        extract_slice(spark, feed, landing, low - 1, up_to=None if following is None else following - 1)
        yield


def stream_feed(spark: SparkSession, source_dir: str, lines_per_chunk: int = LINES_PER_CHUNK,
                live_master: bool = False, **options) -> Warehouse:
    """Stream the feed table into a fresh warehouse, in seq order and in chunks of bounded size.

    Each chunk is extracted into a landing folder and streamed from there as
    one micro-batch, holding at most ``lines_per_chunk`` different lines. Only
    the Parquet row groups of its seq range are read. ``options`` go to
    ``start_warehouse_stream``.
    """
    wh, landing, checkpoint = fresh_warehouse(spark), new_work_dir(spark, "landing"), new_work_dir(spark, "stream-checkpoint")
    wh.create()
    feed = inputs.feed(spark, source_dir)

    def master() -> DataFrame:
        if live_master:
            return master_as_of(inputs.master(spark, source_dir), inputs.changes(spark, source_dir))
        return inputs.master_first(spark, source_dir)

    for _ in land_chunks(spark, feed, landing, lines_per_chunk):
        start_warehouse_stream(landing_stream(spark, f"{landing}/slice_from_*"), wh, master, checkpoint,
                               as_of="landed_at" if live_master else None, **options).awaitTermination()
    return wh


def stream_warehouse_load(spark: SparkSession, source_dir: str, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Stream the feed into a fresh warehouse and return the final fact."""
    return stream_feed(spark, source_dir, lines_per_chunk).read(S.FACT_TABLE)


def stream_load_log(spark: SparkSession, source_dir: str, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Stream the feed into a fresh warehouse and return its load log, one row per chunk."""
    return stream_feed(spark, source_dir, lines_per_chunk).read(S.LOAD_LOG_TABLE)


def stream_load_live_master(spark: SparkSession, source_dir: str, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """As ``stream_warehouse_load`` with each line meeting the master in force when it landed."""
    return stream_feed(spark, source_dir, lines_per_chunk, live_master=True).read(S.FACT_TABLE)


def chunk_audit(wh: Warehouse) -> DataFrame:
    """Per streamed chunk: its seq range, lines read, accepted and rejected, and rows appended per table.

    Appended rows are the growth of each table since the chunk before, so a
    chunk that stopped half-way and was replayed shows what it stored in all.
    The window runs over one small row per chunk.
    """
    sizes = [c for c in S.CHUNK_SIZES.fieldNames() if c != "load_id"]
    before = Window.orderBy("first_seq")
    return wh.read(S.LOAD_LOG_TABLE).where("min_seq is not null").join(wh.read(S.CHUNK_SIZES_TABLE), "load_id").select(
        F.col("min_seq").alias("first_seq"), F.col("max_seq").alias("last_seq"), F.col("stored_lines").alias("lines_read"),
        F.col("accepted_lines").alias("lines_accepted"), F.col("rejected_lines").alias("lines_rejected"), *sizes,
    ).select("first_seq", "last_seq", "lines_read", "lines_accepted", "lines_rejected",
             *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in sizes])


def stream_chunk_audit(spark: SparkSession, source_dir: str, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Stream the feed into a fresh warehouse and audit the load chunk by chunk."""
    return chunk_audit(stream_feed(spark, source_dir, lines_per_chunk, log_sizes=True))


def sales_summary(wh: Warehouse) -> DataFrame:
    """Orders and sales per month, store, supplier and product, from the stored summary alone."""
    return wh.read(S.SUMMARY_TABLE).groupBy("Year", "Month", "StoreID", "SupplierID", "ProductID").agg(
        F.sum("Orders").alias("Orders"), F.sum("TotalSales").alias("TotalSales"))


def stream_sales_summary(spark: SparkSession, source_dir: str, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Stream the feed into a fresh warehouse that keeps a monthly sales summary; return the summary."""
    return sales_summary(stream_feed(spark, source_dir, lines_per_chunk, summarize=True))


def stream_await_master(spark: SparkSession, source_dir: str, max_wait: dt.timedelta = dt.timedelta(days=30),
                        lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Stream the feed and the master changes; settle the lines whose product was not listed when they landed."""
    waiting, landing = WaitingLines(spark, new_work_dir(spark, "waiting-lines")), new_work_dir(spark, "landing")
    for _ in land_chunks(spark, inputs.feed(spark, source_dir), landing, lines_per_chunk):
        waiting.collect_lines(landing_stream(spark, f"{landing}/slice_from_*"), lambda: inputs.master_first(spark, source_dir)).awaitTermination()
    inputs.changes(spark, source_dir)  # fails on another stored schema
    changes = spark.readStream.schema(S.MASTER_CHANGES).parquet(f"{source_path(source_dir, 'master_changes')}*")
    waiting.collect_listings(changes).awaitTermination()
    return waiting.settle(max_wait)


def batch_load_live_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of a batch load in which each line meets the master in force when it landed."""
    return build_star(inputs.classified_live(spark, source_dir)).fact


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): each waiting line looks up its listing.
STREAM_AWAIT_MASTER_SQL = "WITH " + inputs.CLASSIFIED_LINES_CTE_SQL + """,
changed AS (
    SELECT TRY_CAST(regexp_extract(product_id, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS product_id, master_seq, changed_at,
           CASE WHEN instr(product_price, '$') > 0
                 AND regexp_extract(split_part(product_price, '$', 1), '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(split_part(product_price, '$', 1), '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1) AS DOUBLE) END AS price
    FROM master_changes WHERE regexp_extract(product_id, '^\\s*([+-]?[0-9]+)\\s*$', 1) <> ''
),
waiting AS (
    SELECT seq, product_id_num, landed_at, quantity FROM classified c WHERE reject_reason = 'no_master'
       AND NOT EXISTS (SELECT 1 FROM changed m WHERE m.product_id = c.product_id_num AND m.changed_at <= c.landed_at)
),
listed AS (
    SELECT w.seq, m.*, row_number() OVER (PARTITION BY w.seq ORDER BY m.changed_at, m.master_seq) AS rn
    FROM waiting w JOIN changed m ON m.product_id = w.product_id_num AND m.changed_at > w.landed_at AND m.changed_at <= w.landed_at + INTERVAL 720 HOUR
)
SELECT w.seq, w.product_id_num AS ProductID, w.landed_at,
       CASE WHEN l.seq IS NULL THEN 'no_master' WHEN l.price IS NULL THEN 'bad_price' ELSE 'accepted' END AS outcome,
       l.master_seq, l.changed_at AS listed_at, CAST(trunc(w.quantity * l.price) AS BIGINT) AS Sales
FROM waiting w LEFT JOIN listed l ON l.seq = w.seq AND l.rn = 1
"""
