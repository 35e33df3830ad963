"""Streaming loads: chunked streams equal the batch load, restarts lose
nothing, and the live-master stream matches its batch definition."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from starhouse import schema as S
from starhouse.operators.cleanse import master_as_of, master_first_per_product
from starhouse.operators.lines import classify_lines
from starhouse.plans import inputs, streaming, warehouse
from starhouse.sources.extract import extract_slice, landed_lines
from starhouse.streaming import landing_stream, start_warehouse_stream
from starhouse.warehouse import Warehouse
from tests.compare import multiset, plan_text
from tests.fixture_tables import T0, TXN_ROWS, feed_df, feed_rows, master_df, write_sources

ALL_TABLES = (*S.DIMENSION_TABLES, S.FACT_TABLE, S.QUARANTINE_TABLE)


def snapshot(wh):
    return {t: multiset([tuple(r) for r in wh.read(t).collect()]) for t in ALL_TABLES}


def land_chunks(spark, landing, chunks):
    """Write each chunk as one landing folder, with ascending file times."""
    for i, rows in enumerate(chunks):
        path = f"{landing}/slice_from_{i:04d}"
        spark.createDataFrame(feed_rows(rows), S.TXN_FEED).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*.parquet"):
            stamp = 1_600_000_000 + 100 * i
            os.utime(f, (stamp, stamp))


def run_stream(spark, landing, wh, master_fn, checkpoint, as_of=None, after_dimensions=None):
    lines = landing_stream(spark, f"{landing}/slice_from_*", max_files_per_trigger=1)
    q = start_warehouse_stream(lines, wh, master_fn, checkpoint, as_of=as_of,
                               after_dimensions=after_dimensions)
    q.awaitTermination()


# Seq 1-2, 3-9 and 10-14, with the replayed copy of seq 2 and the
# redelivery of seq 1 in later chunks than their first copies.
CHUNKS = [TXN_ROWS[0:2], TXN_ROWS[2:9] + [TXN_ROWS[1]], TXN_ROWS[9:14] + [TXN_ROWS[1]]]


def batch_reference(spark, folder, rows):
    wh = Warehouse(spark, folder).create()
    wh.load(classify_lines(feed_df(spark, rows), master_first_per_product(master_df(spark))))
    return wh


def test_chunked_stream_equals_batch(spark, tmp_dir):
    land_chunks(spark, f"{tmp_dir}/landing", CHUNKS)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    run_stream(spark, f"{tmp_dir}/landing", wh, lambda: master_first_per_product(master_df(spark)),
               f"{tmp_dir}/ck")
    reference = batch_reference(spark, f"{tmp_dir}/ref", [r for c in CHUNKS for r in c])
    assert snapshot(wh) == snapshot(reference)
    assert wh.count(S.FACT_TABLE) == 6
    log = sorted(tuple(r)[2:] for r in wh.read(S.LOAD_LOG_TABLE).collect())
    # Per chunk: stored lines, accepted, rejected, lowest and highest seq.
    assert log == sorted([(2, 2, 0, 1, 2), (8, 5, 3, 2, 9), (6, 3, 3, 2, 14)])


def test_restart_after_stop_between_dimensions_and_fact(spark, tmp_dir):
    land_chunks(spark, f"{tmp_dir}/landing", CHUNKS)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    def master():
        return master_first_per_product(master_df(spark))

    def stop_in_second_chunk(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped between dimension and fact writes")

    with pytest.raises(StreamingQueryException):
        run_stream(spark, f"{tmp_dir}/landing", wh, master, f"{tmp_dir}/ck",
                   after_dimensions=stop_in_second_chunk)
    run_stream(spark, f"{tmp_dir}/landing", wh, master, f"{tmp_dir}/ck")
    reference = batch_reference(spark, f"{tmp_dir}/ref", [r for c in CHUNKS for r in c])
    assert snapshot(wh) == snapshot(reference)
    # The interrupted batch was replayed, yet every batch logs once.
    log = sorted((r.load_id, r.stored_lines) for r in wh.read(S.LOAD_LOG_TABLE).collect())
    assert [n for _, n in log] == [len(c) for c in CHUNKS]


def test_live_master_stream(spark, tmp_dir):
    # Product 999 is listed after seq 11 landed; seq 15 buys it afterwards.
    late_line = (15, "12", "05/06/19 10:00", "999", "14", "Eve", "Female", 2)
    listing = (8, "999", "Widget", "10$", 6, "Nova", 1, "Tech Haven",
               T0 + dt.timedelta(hours=14, minutes=30))
    chunks = [TXN_ROWS[0:7], TXN_ROWS[7:14] + [late_line]]
    changes = spark.createDataFrame([listing], S.MASTER_CHANGES)
    land_chunks(spark, f"{tmp_dir}/landing", chunks)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    run_stream(spark, f"{tmp_dir}/landing", wh, lambda: master_as_of(master_df(spark), changes),
               f"{tmp_dir}/ck", as_of="landed_at")
    fact = {r.OrderID: r.Sales for r in wh.read(S.FACT_TABLE).collect()}
    assert fact[12] == 20 and 10 not in fact
    quarantine = {r.seq: r.reject_reason for r in wh.read(S.QUARANTINE_TABLE).collect()}
    assert quarantine[11] == "no_master"
    batch = Warehouse(spark, f"{tmp_dir}/ref").create()
    batch.load(classify_lines(feed_df(spark, [r for c in chunks for r in c]),
                              master_as_of(master_df(spark), changes), as_of="landed_at"))
    assert snapshot(wh) == snapshot(batch)


def test_extract_resumes_without_gap_or_repeat(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    first = extract_slice(spark, feed_df(spark, TXN_ROWS[:8] + [TXN_ROWS[1]]), landing)
    assert sorted(r.seq for r in first.collect()) == list(range(1, 9))
    # More lines land; the next extract starts after the stored mark.
    second = extract_slice(spark, feed_df(spark), landing)
    assert sorted(r.seq for r in second.collect()) == list(range(9, 15))
    # Nothing new: an empty slice, and the mark stays.
    third = extract_slice(spark, feed_df(spark), landing)
    assert third.count() == 0
    assert sorted(r.seq for r in landed_lines(spark, landing).collect()) == list(range(1, 15))
    # The seq filter of an extract reaches the Parquet scan.
    feed_path = f"{tmp_dir}/feed"
    feed_df(spark).write.parquet(feed_path)
    plan = plan_text(spark.read.parquet(feed_path).where(F.col("seq") > 3))
    assert "GreaterThan(seq,3)" in plan


def test_rounds_of_extract_and_stream_equal_batch_on_odd_tables(spark, tmp_dir, test_data_dir):
    source = f"{test_data_dir}/odd"
    feed = inputs.feed(spark, source)
    cuts = sorted(feed.selectExpr("percentile(seq, array(0.33, 0.66)) AS p").first()["p"])
    landing, wh = f"{tmp_dir}/landing", Warehouse(spark, f"{tmp_dir}/wh")

    def master():
        return master_first_per_product(inputs.master(spark, source))

    for limit in [*cuts, None]:
        arrived = feed if limit is None else feed.where(F.col("seq") <= int(limit))
        extract_slice(spark, arrived, landing)
        run = start_warehouse_stream(landing_stream(spark, f"{landing}/slice_from_*"), wh, master,
                                     f"{tmp_dir}/ck")
        run.awaitTermination()
    reference = Warehouse(spark, f"{tmp_dir}/ref").create()
    reference.load(inputs.classified(spark, source))
    assert snapshot(wh) == snapshot(reference)


def test_live_master_stream_equals_its_batch_definition(spark, test_data_dir):
    source = f"{test_data_dir}/odd"
    streamed = streaming.stream_load_live_master(spark, source)
    batch = streaming.batch_load_live_master(spark, source)
    assert multiset([tuple(r) for r in streamed.collect()]) == multiset([tuple(r) for r in batch.collect()])


def test_chunks_hold_a_number_of_lines_however_far_apart_their_seqs(spark, tmp_dir):
    # The same lines, numbered with very wide gaps; copies of a line keep one number.
    far = lambda seq: seq * 10**15
    wide = [(far(r[0]), *r[1:]) for r in feed_rows(TXN_ROWS + [TXN_ROWS[1]])]
    source = write_sources(spark, f"{tmp_dir}/sources")
    spark.createDataFrame(wide, S.TXN_FEED).write.mode("overwrite").parquet(f"{source}/txn_feed.parquet")
    wh = streaming.stream_feed(spark, source, lines_per_chunk=5)
    log = sorted((r.min_seq, r.max_seq, r.stored_lines) for r in wh.read(S.LOAD_LOG_TABLE).collect())
    assert log == [(far(1), far(5), 5), (far(6), far(10), 5), (far(11), far(14), 4)]
    reference = Warehouse(spark, f"{tmp_dir}/ref").create()
    reference.load(inputs.classified(spark, source))
    assert snapshot(wh) == snapshot(reference)


def test_an_empty_feed_streams_in_no_chunk(spark):
    assert streaming.chunk_starts(spark.createDataFrame([], S.TXN_FEED), 5) == []


def test_only_lines_near_the_start_of_a_chunk_are_numbered(spark, monkeypatch):
    seqs = [seq * seq for seq in range(-50, 1000)]
    feed = spark.createDataFrame([(seq,) for seq in seqs], "seq long")
    numbered, number_rows = [], streaming.number_rows

    def counted(rows, *args):
        numbered.append(rows.count())
        return number_rows(rows, *args)

    monkeypatch.setattr(streaming, "number_rows", counted)
    assert streaming.chunk_starts(feed, 300) == sorted(set(seqs))[::300]
    assert sum(numbered) < 100


def test_stream_job_reads_a_feed_folder(spark, tmp_dir):
    source = write_sources(spark, f"{tmp_dir}/sources")
    streamed = streaming.stream_warehouse_load(spark, source)
    batch = warehouse.batch_warehouse_load(spark, source)
    assert multiset([tuple(r) for r in streamed.collect()]) == multiset([tuple(r) for r in batch.collect()])
    assert streamed.count() == 6
