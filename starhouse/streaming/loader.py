"""Continuous warehouse load with Structured Streaming.

The landing folder is read as a file stream with the declared schema; every
micro-batch goes through ``foreachBatch``, which re-reads master data (so a
product listed mid-stream starts matching from the next chunk), classifies
the chunk and inserts it into the warehouse: five dimensions, then the fact,
then the quarantine. Progress is checkpointed by Structured Streaming; a
chunk that was interrupted is replayed after a restart, and insert-if-absent
makes the replay append only what the interrupted attempt did not store.
There is no watermark: a late line loads whenever it arrives.

First-wins across chunks holds when chunks arrive in seq order, as the
incremental extract lands them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse import schema as S
from starhouse.operators.lines import classify_lines
from starhouse.sources.readers import check_stored_schema
from starhouse.warehouse import Warehouse


def landing_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None,
                   sample_path: str | None = None) -> DataFrame:
    """The landing folder as a stream of sales lines with the declared schema.

    ``sample_path`` names an already landed file or folder whose stored schema
    is checked against the declared one before the stream starts.
    """
    if sample_path is not None:
        check_stored_schema(spark, sample_path, S.TXN_FEED)
    reader = spark.readStream.schema(S.TXN_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_glob)


def start_warehouse_stream(
    lines: DataFrame,
    warehouse: Warehouse,
    master_for_chunk: Callable[[], DataFrame],
    checkpoint: str,
    as_of: str | None = None,
    max_year: int = S.DEFAULT_MAX_YEAR,
    available_now: bool = True,
    processing_time: str | None = None,
    after_dimensions: Callable[[int], None] | None = None,
    summarize: bool = False,
    log_sizes: bool = False,
) -> StreamingQuery:
    """Start loading ``lines`` (a streaming DataFrame) into ``warehouse``.

    ``master_for_chunk`` is called once per micro-batch and returns master
    data with one row per product id, or, with ``as_of`` naming the landing
    time column, the validity intervals of ``master_as_of``.
    ``after_dimensions`` is called with the batch id between the dimension
    and the fact writes. ``summarize`` keeps the monthly sales summary
    current, ``log_sizes`` records the size of every table after each chunk.
    """
    warehouse.create()
    # Log rows are keyed by stream and batch, so a replayed batch logs once.
    stream_name = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def load_chunk(chunk: DataFrame, batch_id: int) -> None:
        classified = classify_lines(chunk, master_for_chunk(), max_year, as_of)
        hook = (lambda: after_dimensions(batch_id)) if after_dimensions else None
        load_id = f"{stream_name}-batch-{batch_id:06d}"
        warehouse.load(classified, count=False, after_dimensions=hook, load_id=load_id, summarize=summarize)
        if log_sizes:
            warehouse.log_sizes(load_id)

    writer = lines.writeStream.foreachBatch(load_chunk).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
