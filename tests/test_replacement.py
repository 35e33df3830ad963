"""Replacing a table never leaves it empty and never breaks earlier results."""

from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.plans import streaming, warehouse
from starhouse.plans.inputs import classified
from starhouse.warehouse import Warehouse
from tests.compare import multiset
from tests.fixture_tables import write_sources


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


def test_both_snapshots_stay_readable(spark, tmp_dir):
    sources = write_sources(spark, f"{tmp_dir}/sources")
    wh = Warehouse(spark, f"{tmp_dir}/wh").create()
    wh.load(classified(spark, sources))
    first = warehouse.refresh_store_snapshot(wh)
    second = warehouse.refresh_store_snapshot(wh)
    assert rows(first) == rows(second) and first.count() > 0


def test_stop_during_replacement_keeps_the_quarantine(spark, tmp_dir):
    sources = write_sources(spark, f"{tmp_dir}/sources")
    wh = Warehouse(spark, f"{tmp_dir}/wh").create()
    wh.load(classified(spark, sources))
    before = rows(wh.read(S.QUARANTINE_TABLE))
    # A new version that was never committed: half of the rows and no success mark.
    unfinished = f"{tmp_dir}/wh/{S.QUARANTINE_TABLE}__v1"
    wh.read(S.QUARANTINE_TABLE).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert rows(wh.read(S.QUARANTINE_TABLE)) == before
    wh.replace(S.QUARANTINE_TABLE, wh.read(S.QUARANTINE_TABLE))
    assert rows(wh.read(S.QUARANTINE_TABLE)) == before


def test_stream_ignores_a_similarly_named_folder(spark, tmp_dir):
    sources = write_sources(spark, f"{tmp_dir}/sources")
    # Lines with other order numbers, which a stream of the feed must not read.
    feed = spark.read.parquet(f"{sources}/txn_feed.parquet")
    feed.withColumn("order_id", F.concat(F.lit("99"), "order_id")).write.parquet(f"{sources}/txn_feed.parquet.bak")
    assert rows(streaming.stream_warehouse_load(spark, sources)) == rows(warehouse.batch_warehouse_load(spark, sources))
