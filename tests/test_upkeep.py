"""Maintenance of stored warehouses and streams in several chunks, on the odd tables.

These hold NULLs, repeated rows and repeated keys.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import reports
from starhouse.operators.reports import monthly_summary
from starhouse.plans import inputs, streaming, upkeep, warehouse
from starhouse.sources.readers import SchemaMismatchError, scan_transactions
from tests.compare import compare, duck, multiset
from tests.fixture_tables import feed_df


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def source(test_data_dir):
    return f"{test_data_dir}/odd"


@pytest.fixture(scope="module")
def batch(spark, source):
    return inputs.stored_warehouse(spark, source)


@pytest.fixture(scope="module")
def chunk(spark, source):
    return inputs.feed(spark, source).select("seq").distinct().count() // 3 + 1


@pytest.fixture(scope="module")
def streamed(spark, source, chunk):
    return streaming.stream_feed(spark, source, chunk, summarize=True, log_sizes=True)


def test_stream_in_chunks_equals_the_batch_load(batch, streamed):
    for table in upkeep.TABLES:
        assert rows(streamed.read(table)) == rows(batch.read(table)), table
    assert streamed.read(S.LOAD_LOG_TABLE).count() == 3


def test_chunk_audit_adds_up(spark, source, batch, streamed):
    audit = streaming.chunk_audit(streamed).orderBy("first_seq").collect()
    assert len(audit) == 3
    assert all(a.last_seq < b.first_seq for a, b in zip(audit, audit[1:]))
    assert sum(r.lines_read for r in audit) == inputs.feed(spark, source).select("seq").distinct().count()
    assert sum(r.fact_rows for r in audit) == batch.count(S.FACT_TABLE)
    assert sum(r.quarantine_rows for r in audit) == batch.count(S.QUARANTINE_TABLE)


def test_summary_equals_the_fact(batch, streamed):
    summary = streaming.sales_summary(streamed)
    assert rows(summary) == rows(monthly_summary(batch.read(S.FACT_TABLE)))


def test_interrupted_load_counts_once_in_the_summary(spark, source, tmp_dir):
    wh, lines = upkeep.Warehouse(spark, tmp_dir).create(), inputs.classified(spark, source)
    # As if the load had stopped after the summary and before the fact.
    new = inputs.derived_star(spark, source).fact
    wh.append_absent(S.SUMMARY_TABLE, monthly_summary(new).withColumn("load_id", F.lit("a")))
    wh.load(lines, load_id="a", summarize=True)
    wh.load(lines, load_id="a", summarize=True)
    assert rows(streaming.sales_summary(wh)) == rows(monthly_summary(wh.read(S.FACT_TABLE)))


def test_compaction_keeps_every_row(batch, streamed, spark, source):
    first = {r.table_name: r for r in upkeep.compact_warehouse(streamed).collect()}
    assert first[S.FACT_TABLE].files_after == 1 < first[S.FACT_TABLE].files_before
    again = upkeep.compact_warehouse(streamed).collect()
    assert all(r.files_before == r.files_after for r in again)
    # The same lines append nothing to the compacted tables.
    streamed.load(inputs.classified(spark, source), count=False)
    for table in upkeep.TABLES:
        assert rows(streamed.read(table)) == rows(batch.read(table)), table


def test_differences_are_counted_by_key(spark):
    schema = "k int, v string"
    first = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (None, "c")], schema)
    second = spark.createDataFrame([(1, "A"), (2, None), (4, "b"), (None, "c")], schema)
    assert tuple(upkeep.table_difference(first, second, ("k",)).first()) == (1, 1, 1, 2)
    assert tuple(upkeep.table_difference(first, first, ("k",)).first()) == (0, 0, 0, 4)


def test_withdrawal_equals_a_load_without_the_lines(spark, source, tmp_dir):
    lines = inputs.classified(spark, source)
    low, high = [t.replace(tzinfo=dt.timezone.utc) for t in spark.sql(
        "SELECT timestamp_micros(bigint(p[0])), timestamp_micros(bigint(p[1])) FROM (SELECT percentile(unix_micros(landed_at), array(0.2, 0.6)) p FROM {lines})",
        lines=lines).toPandas().iloc[0]]
    gone = (F.col("landed_at") >= F.lit(low)) & (F.col("landed_at") < F.lit(high))
    wh, reference = upkeep.Warehouse(spark, f"{tmp_dir}/a").create(), upkeep.Warehouse(spark, f"{tmp_dir}/b").create()
    wh.load(lines, count=False)
    reference.load(lines.where(~gone), count=False)
    report = upkeep.withdraw_lines(wh, lines, gone).collect()
    assert sum(r.rows_removed for r in report) > 0
    for r in report:
        assert rows(wh.read(r.table_name)) == rows(reference.read(r.table_name)), r.table_name
        assert r.rows_stored == reference.count(r.table_name)
    again = upkeep.withdraw_lines(wh, lines, gone).collect()
    assert all(r.rows_removed == r.rows_changed == 0 for r in again)


def test_report_views_hold_the_rows_of_their_reports(spark, batch):
    warehouse.register_report_views(batch)
    star = batch.star()
    assert rows(spark.table("SUPPLIER_PERFORMANCE_MV")) == rows(reports.supplier_monthly_performance(star))
    assert rows(spark.table("CUSTOMER_STORE_SALES_MV")) == rows(reports.customer_store_monthly_sales(star).select(
        "StoreID", "StoreName", "CustomerName", "Month", "TotalSales"))


def test_stored_reports_are_read_by_other_sessions(spark, batch):
    report = upkeep.store_reports(batch, "reports_test").collect()
    total = batch.read(S.FACT_TABLE).agg(F.sum("Sales")).first()[0]
    assert [r.total_sales for r in report] == [total] * 4
    other = spark.newSession()
    for r in report:
        assert other.table(f"reports_test.{r.object_name}").count() == r.row_count


def test_stored_reports_follow_new_table_versions(spark, source, tmp_dir):
    lines, early = inputs.classified(spark, source), F.col("seq") % 2 == 0
    wh = upkeep.Warehouse(spark, f"{tmp_dir}/wh")
    for part in (early & (F.col("seq") % 3 == 0), early & (F.col("seq") % 3 != 0)):
        wh.load(lines.where(part), count=False)
    upkeep.store_reports(wh, "followed")
    assert wh.compact(S.FACT_TABLE)[0] > 1
    wh.load(lines.where(~early), count=False)
    spark.catalog.refreshTable(f"followed.{S.FACT_TABLE}")
    total = wh.read(S.FACT_TABLE).agg(F.sum("Sales")).first()[0]
    assert spark.table("followed.STOREANALYSIS_MV").agg(F.sum("STORE_TOTAL")).first()[0] == total


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_versioned_fact_matches_reference_sql(spark, test_data_dir, scale):
    folder = f"{test_data_dir}/{scale}"
    ok, message = compare(warehouse.fact_versioned_master(spark, folder), duck(folder), warehouse.FACT_VERSIONED_MASTER_SQL)
    assert ok, message


def test_missing_column_in_the_last_file_fails(spark, tmp_dir):
    feed_df(spark).coalesce(1).write.parquet(f"{tmp_dir}/feed")
    feed_df(spark).drop("gender").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/feed")
    with pytest.raises(SchemaMismatchError, match="gender"):
        scan_transactions(spark, f"{tmp_dir}/feed")


def test_withdrawal_classifies_the_feed_once(spark, source, monkeypatch):
    calls, classified = [], inputs.classified
    monkeypatch.setattr(inputs, "classified", lambda *a: calls.append(a) or classified(*a))
    assert upkeep.withdraw_landed_lines(spark, source).count() == len(upkeep.TABLES)
    assert len(calls) == 1
