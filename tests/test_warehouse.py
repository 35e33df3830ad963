"""Warehouse writes: insert-if-absent, reruns, incremental merges, reprocessing,
views, the snapshot and key checks. Small tables keep these quick."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import reports
from starhouse.operators.cleanse import master_first_per_product
from starhouse.operators.integrity import check_integrity
from starhouse.operators.lines import accepted_lines, classify_lines
from starhouse.operators.star import build_star, dim_customer, quarantine_rows
from starhouse.plans import inputs
from starhouse.plans import warehouse as W
from starhouse.session import path_exists, written_copy
from starhouse.warehouse import Warehouse, reject_ranges
from tests.compare import data_dir, multiset
from tests.fixture_tables import feed_df, master_df

ALL_TABLES = (*S.DIMENSION_TABLES, S.FACT_TABLE, S.QUARANTINE_TABLE)


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def snapshot(wh):
    return {t: multiset([tuple(r) for r in wh.read(t).collect()]) for t in ALL_TABLES}


def test_load_equals_derived_star_and_rerun_changes_nothing(spark, source, tmp_dir):
    wh = Warehouse(spark, tmp_dir).create()
    classified = inputs.classified(spark, source)
    first = wh.load(classified)
    star = build_star(classified)
    for t in S.STAR_TABLES:
        assert multiset([tuple(r) for r in wh.read(t).collect()]) == \
            multiset([tuple(r) for r in star.table(t).collect()]), t
    assert first[S.FACT_TABLE].written == first[S.FACT_TABLE].stored == star.fact.count()
    before = snapshot(wh)
    again = wh.load(classified)
    assert all(again[t].written == 0 for t in ALL_TABLES)
    assert snapshot(wh) == before
    # A feed with every line delivered twice more changes nothing either.
    tripled = inputs.feed(spark, source)
    tripled = tripled.unionByName(tripled).unionByName(tripled)
    wh.load(classify_lines(tripled, inputs.master_first(spark, source)))
    assert snapshot(wh) == before
    assert {r.violations for r in check_integrity(wh.star()).collect()} == {0}


def test_write_warehouse_report(spark, source):
    report = {r.table_name: (r.rows_written, r.rows_stored) for r in W.write_warehouse(spark, source).collect()}
    assert set(report) == set(S.STAR_TABLES)
    assert all(w == s and w > 0 for w, s in report.values())


def test_stop_between_dimensions_and_fact_then_rerun(spark, source, tmp_dir):
    classified = inputs.classified(spark, source)
    wh = Warehouse(spark, tmp_dir).create()

    def stop():
        raise RuntimeError("stopped between dimension and fact writes")

    with pytest.raises(RuntimeError):
        wh.load(classified, after_dimensions=stop)
    assert wh.count(S.FACT_TABLE) == 0 and wh.count("CUSTOMER_DIM") > 0
    wh.load(classified)
    reference = Warehouse(spark, tmp_dir + "-ref").create()
    reference.load(classified)
    assert snapshot(wh) == snapshot(reference)


def test_load_keeps_no_lines_in_executor_memory(spark, source, tmp_dir):
    def cached():
        return len(spark.sparkContext._jsc.getPersistentRDDs())

    before, during = cached(), []
    Warehouse(spark, tmp_dir).load(inputs.classified(spark, source), count=False, after_dimensions=lambda: during.append(cached()))
    # Only the sold master rows are cached, which are no more than master data has.
    assert during == [before + 1]


def test_written_copy_goes_at_the_end(spark):
    with written_copy(spark.range(5)) as copy:
        path = copy.inputFiles()[0].rsplit("/", 1)[0]
        assert path_exists(spark, path) and copy.count() == 5
    assert not path_exists(spark, path)


@pytest.mark.parametrize("cutoff", [dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc),
                                    dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)])
def test_incremental_merge_law(spark, source, tmp_dir, cutoff):
    classified = inputs.classified(spark, source)
    t = F.lit(cutoff).cast("timestamp")
    wh = Warehouse(spark, tmp_dir).create()
    wh.load(classified.where(F.col("landed_at") < t))
    stored_fact = wh.count(S.FACT_TABLE)
    appended = W.merge_new_lines(wh, classified.where(F.col("landed_at") >= t))
    assert wh.count(S.FACT_TABLE) == stored_fact + appended.count()
    full = Warehouse(spark, tmp_dir + "-full").create()
    full.load(classified)
    assert snapshot(wh) == snapshot(full)
    again = W.merge_new_lines(wh, classified.where(F.col("landed_at") >= t))
    assert again.count() == 0


def test_insert_if_absent_law(spark, source, tmp_dir):
    cutoff = W.DEFAULT_CUTOFF
    appended = W.insert_if_absent(spark, source, cutoff)
    classified = inputs.classified(spark, source)
    t = F.lit(cutoff).cast("timestamp")
    stored = dim_customer(accepted_lines(classified.where(F.col("landed_at") < t)))
    full = dim_customer(accepted_lines(classified))
    assert multiset([tuple(r) for r in stored.unionByName(appended).collect()]) == \
        multiset([tuple(r) for r in full.collect()])


def test_reprocess_no_master_rejects(spark, source):
    wh = W.loaded_warehouse(spark, source)
    quarantine_before = wh.read(S.QUARANTINE_TABLE).count()
    facts_before = wh.count(S.FACT_TABLE)
    appended = W.retry_no_master(wh, inputs.effective(spark, source))
    n = appended.count()
    assert wh.count(S.FACT_TABLE) == facts_before + n
    q = wh.read(S.QUARANTINE_TABLE)
    assert q.count() <= quarantine_before
    # A rerun changes nothing.
    snap = snapshot(wh)
    assert W.retry_no_master(wh, inputs.effective(spark, source)).count() == 0
    assert snapshot(wh) == snap
    assert {r.violations for r in check_integrity(wh.star()).collect()} == {0}


def test_views_follow_later_loads_and_snapshot_refresh(spark, source, tmp_dir):
    classified = inputs.classified(spark, source)
    t = F.lit(W.DEFAULT_CUTOFF).cast("timestamp")
    wh = Warehouse(spark, tmp_dir).create()
    wh.load(classified.where(F.col("landed_at") < t))
    W.register_report_views(wh)
    before = spark.table("STOREANALYSIS_MV").count()
    snap1 = [tuple(r) for r in W.refresh_store_snapshot(wh).collect()]
    assert snap1 == [tuple(r) for r in W.refresh_store_snapshot(wh).collect()]
    wh.load(classified.where(F.col("landed_at") >= t))
    after = spark.table("STOREANALYSIS_MV").collect()
    assert len(after) >= before
    expected = reports.store_product_sales(build_star(classified))
    assert multiset([tuple(r) for r in after]) == multiset([tuple(r) for r in expected.collect()])
    snap2 = W.refresh_store_snapshot(wh)
    assert multiset([(r.STORE_ID, r.PROD_ID, int(r.STORE_TOTAL)) for r in snap2.collect()]) == \
        multiset([tuple(r) for r in expected.collect()])


def test_quarantine_matches_derivation(spark, source):
    stored = W.quarantine_rows(spark, source)
    derived = quarantine_rows(inputs.classified(spark, source))
    assert multiset([tuple(r) for r in stored.collect()]) == multiset([tuple(r) for r in derived.collect()])


def test_star_schema_in_catalog(spark, source):
    report = {r.table_name: r for r in W.create_star_schema(spark, source).collect()}
    assert set(report) == {f"sales_dw.{t}" for t in (*S.STAR_TABLES, S.QUARANTINE_TABLE, S.LOAD_LOG_TABLE)}
    fact = build_star(inputs.classified(spark, source)).fact
    assert report["sales_dw.Transactions_Fact"].rows_stored == fact.count()
    assert report["sales_dw.Transactions_Fact"].table_key == "OrderID"
    by_sql = spark.sql("SELECT sum(Sales) AS s FROM sales_dw.Transactions_Fact").first().s
    assert by_sql == fact.agg(F.sum("Sales")).first()[0]
    assert spark.table("sales_dw.PRODUCT_DIM").schema["ProductPrice"].dataType.simpleString() == "decimal(10,2)"


def test_same_customer_batch_twice_appends_nothing(spark, source, tmp_dir):
    classified = inputs.classified(spark, source)
    t = F.lit(W.DEFAULT_CUTOFF).cast("timestamp")
    wh = Warehouse(spark, tmp_dir)
    wh.load(classified.where(F.col("landed_at") < t), count=False)
    batch = dim_customer(accepted_lines(classified.where(F.col("landed_at") >= t)))
    first = wh.append_absent("CUSTOMER_DIM", batch, keep=True)
    assert first.written == first.rows.count() > 0
    again = wh.append_absent("CUSTOMER_DIM", batch, keep=True)
    assert again.written == 0 and again.rows.count() == 0


def test_reprocess_leaves_no_loadable_line_in_quarantine(spark, source):
    wh = W.loaded_warehouse(spark, source)
    effective = inputs.effective(spark, source)
    W.retry_no_master(wh, effective)
    q = wh.read(S.QUARANTINE_TABLE)
    still = classify_lines(q.where(F.col("reject_reason").isin("no_master", "bad_price")).drop("reject_reason"),
                           effective)
    assert still.where(F.col("reject_reason").isNull()).count() == 0
    # Reasons in the quarantine now match a retry against the current master.
    moved = still.join(q.select("seq", F.col("reject_reason").alias("stored")), "seq")
    assert moved.where(F.col("stored") != F.col("reject_reason")).count() == 0


def test_quarantine_lookups_read_the_ranges_of_the_rejected_order_ids(spark, tmp_dir):
    # Made-up rejected lines: ids of several lengths, an unreadable one and none at all.
    bad = [(seq, order, "no date", "101", "10", "Ada", "Female", 1)
           for seq, order in enumerate(["7", "15", "19", "150", "x9", "é", None], start=1)]
    lines = classify_lines(feed_df(spark, bad), master_first_per_product(master_df(spark)))
    assert sorted(reject_ranges(lines), key=str) == [("15", "19"), ("150", "150"), ("7", "7"), ("x9", "é"), (None, None)]
    wh = Warehouse(spark, tmp_dir).create()
    assert wh.load(lines)[S.QUARANTINE_TABLE].written == len(bad)
    assert wh.load(lines)[S.QUARANTINE_TABLE].written == 0
    fewer = lines.where("order_id IN ('15', '150')")
    assert wh.load(fewer)[S.QUARANTINE_TABLE].written == 0
    assert reject_ranges(lines.where("false")) == []
