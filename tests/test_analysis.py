"""Analyses that reference SQL cannot state in full: estimates, name pairs, forecasts; and stores that they keep."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import analysis as A
from starhouse.plans import analysis, deliveries, inputs, streaming
from starhouse.plans.warehouse import fresh_warehouse
from starhouse.streaming.awaiting import WaitingLines
from starhouse.streaming.loader import landing_stream
from tests.compare import compare, duck, multiset, plan_text


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("first,last", [("2019-01-01", "2019-12-31"), ("2018-11-01", "2019-02-28")])
def test_reach_estimates_are_close_for_any_span(spark, test_data_dir, first, last):
    source = f"{test_data_dir}/sf0.01"
    found = {r.StoreID: r.customers for r in analysis.customer_reach(spark, source, first[:7], last[:7]).collect()}
    exact = dict(duck(source).execute(analysis.EXACT_REACH_SQL, {"first": first, "last": last}).fetchall())
    assert found.keys() == exact.keys() and None in found
    assert all(abs(found[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
    assert analysis.customer_reach(spark, source, "1999-01", "1999-02").collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_name_pairs_match_all_pairs(spark, edits):
    rng = random.Random(8)
    # Made-up names: short ones, other case and spaces, letters beyond ASCII, a missing one.
    names = [None, "", " ", "A", "b", "É", "Ann Lee", "ann  lee", "Ann Leé", "An Lee", "Bo 𝒳u", "Bo u"]
    names += ["".join(rng.choice("abc ") for _ in range(rng.randrange(1, 7))) for _ in range(80)]
    found = A.likely_duplicate_names(spark.createDataFrame([(n,) for n in names], "Name string"), edits)
    plain = lambda n: " ".join(x for x in n.lower().split(" ") if x)
    different = sorted({n for n in names if n is not None}, key=str.encode)
    expected = [(a, b, distance(plain(a), plain(b)), names.count(a), names.count(b))
                for i, a in enumerate(different) for b in different[i + 1:] if distance(plain(a), plain(b)) <= edits]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_forecast_follows_weekdays_and_ignores_stray_dates(spark):
    start = dt.date(2018, 1, 1)
    sales = lambda day: 700 if day.weekday() == 5 else 100
    days = [start + dt.timedelta(days=i) for i in range(3 * 365 + 1)]
    fact = [(i, d, 1, 1, 1, 7, sales(d)) for i, d in enumerate(days)] + [(9999, dt.date(2045, 5, 5), 1, 1, 1, 7, 10**6)]
    found = A.forecast_store_sales(spark.createDataFrame(fact, S.TRANSACTIONS_FACT)).collect()
    assert [r.SalesDate for r in sorted(found, key=lambda r: r.SalesDate)] == [days[-1] + dt.timedelta(days=i) for i in range(1, 32)]
    assert all(abs(r.expected - sales(r.SalesDate)) < 0.1 * sales(r.SalesDate) and r.low <= r.expected <= r.high for r in found)


def test_publication_renews_only_what_changed(spark, test_data_dir, tmp_dir):
    lines = inputs.classified(spark, f"{test_data_dir}/odd")
    wh, early = fresh_warehouse(spark), F.col("landed_at") < F.lit("2018-07-01").cast("timestamp")
    wh.load(lines.where(early), count=False)
    assert deliveries.publish_months(wh, tmp_dir).count() > 1
    assert deliveries.publish_months(wh, tmp_dir).count() == 0
    wh.load(lines.where(~early), count=False)
    deliveries.publish_months(wh, tmp_dir)
    published = deliveries.published_fact(spark, tmp_dir)
    assert rows(published.drop("Year", "Month")) == rows(wh.read(S.FACT_TABLE))
    assert "PartitionFilters: [isnotnull(Year" in plan_text(published.where("Year = 2019 AND Month = 3"))


def test_held_deliveries_stay_out_of_every_table(spark, test_data_dir):
    lines = inputs.classified(spark, f"{test_data_dir}/odd")
    wh, reference = fresh_warehouse(spark), fresh_warehouse(spark)
    report = deliveries.load_deliveries(wh, lines, 0.15)
    held = [r.landing_day for r in report.where("status = 'held'").collect()]
    assert 0 < len(held) < report.count()
    inside = F.to_date("landed_at").isin(held)
    reference.load(lines.where(~inside), count=False)
    tables = (*S.DIMENSION_TABLES, S.FACT_TABLE, S.QUARANTINE_TABLE)
    deliveries.load_deliveries(wh, lines, 0.15)
    for table in tables:
        assert rows(wh.read(table)) == rows(reference.read(table)), table
    kept = spark.read.parquet(f"{wh.root}/HELD_LINES").select(S.TXN_FEED.fieldNames())
    assert rows(kept) == rows(inputs.feed(spark, f"{test_data_dir}/odd").where(inside).distinct())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_waiting_lines_match_reference_sql(spark, test_data_dir, scale):
    source = f"{test_data_dir}/{scale}"
    ok, message = compare(streaming.stream_await_master(spark, source), duck(source), streaming.STREAM_AWAIT_MASTER_SQL)
    assert ok, message


def test_waiting_lines_survive_a_stop(spark, test_data_dir, tmp_dir):
    source, wait = f"{test_data_dir}/odd", dt.timedelta(days=30)
    waiting = WaitingLines(spark, f"{tmp_dir}/waiting")
    assert waiting.settle(wait).collect() == []
    feed = inputs.feed(spark, source)
    stops = []

    def master():
        stops.append(1)
        if len(stops) == 2:
            raise RuntimeError("stopped in the second chunk")
        return inputs.master_first(spark, source)

    for _ in streaming.land_chunks(spark, feed, f"{tmp_dir}/landing", feed.select("seq").distinct().count() // 2 + 1):
        run = lambda: waiting.collect_lines(landing_stream(spark, f"{tmp_dir}/landing/slice_from_*"), master).awaitTermination()
        if stops:
            with pytest.raises(Exception, match="stopped in the second chunk"):
                run()
        run()
    now = waiting.settle(wait, now=dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc))
    assert {r.outcome for r in now.select("outcome").distinct().collect()} == {"waiting"}
    waiting.collect_listings(spark.readStream.schema(S.MASTER_CHANGES).parquet(f"{source}/master_changes.parquet*")).awaitTermination()
    assert rows(waiting.settle(wait)) == rows(streaming.stream_await_master(spark, source))


def test_visits_derive_the_lines_once(spark, test_data_dir):
    visits = analysis.customer_visits(spark, f"{test_data_dir}/odd")
    assert "txn_feed" not in plan_text(visits)  # only the stored totals per order are read again


def test_delivery_report_does_not_read_the_feed_again(spark, test_data_dir):
    report = deliveries.gated_warehouse_load(spark, f"{test_data_dir}/odd")
    assert "txn_feed" not in plan_text(report)
