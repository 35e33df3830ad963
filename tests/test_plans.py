"""Physical plans: no Python in the hot path, no cartesian products, filters
and column pruning reach the Parquet scan, and first-wins pre-aggregates."""

import pytest

from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import reports
from starhouse.operators.cleanse import master_first_per_product
from starhouse.operators.lines import classify_lines
from starhouse.operators.star import build_star
from starhouse.plans import cleansing, inputs, star
from starhouse.plans import reports as report_jobs
from starhouse.plans import warehouse as W
from starhouse.warehouse import Warehouse, load_stats
from tests.compare import data_dir, plan_text


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.mark.parametrize("job", [
    cleansing.accepted_transactions, cleansing.rejected_transactions, star.fact_transactions,
    star.star_join, star.lost_order_lines, star.load_reconciliation,
    report_jobs.top_weekend_products, report_jobs.customer_store_monthly_sales,
    report_jobs.top_weekend_products_ci, report_jobs.product_month_rollup,
])
def test_no_python_or_cartesian(spark, source, job):
    plan = plan_text(job(spark, source))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, source):
    plan = plan_text(cleansing.unmatched_transactions(spark, source))
    feed_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<seq")]
    assert feed_scan and all("customer_name" not in line and "landed_at" not in line for line in feed_scan)


def test_order_fact_is_pre_aggregated(spark, source):
    plan = plan_text(star.fact_transactions(spark, source))
    assert "partial_min_by" in plan and "HashAggregate" in plan


def test_year_filter_reaches_stored_fact_scan(spark, source):
    wh = W.loaded_warehouse(spark, source)
    plan = plan_text(reports.top_customers(wh.star()))
    assert "PushedFilters: [IsNotNull(OrderDate), GreaterThanOrEqual(OrderDate,2019-01-01)" in plan


def test_stored_key_range_reaches_scan(spark, source, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    classified = inputs.classified(spark, source)
    wh.load(classified, count=False)
    bounds = load_stats(classified)["bounds"][S.FACT_TABLE]
    plan = plan_text(wh.absent_rows(S.FACT_TABLE, build_star(classified).fact, bounds))
    assert f"GreaterThanOrEqual(OrderID,{bounds[0]})" in plan and f"LessThanOrEqual(OrderID,{bounds[1]})" in plan


def test_pairs_of_large_orders_are_found_block_by_block(spark):
    from collections import Counter
    from itertools import combinations

    from starhouse.operators.reports import products_bought_together
    baskets = {1: range(25), 2: range(10, 18), 3: [4], 4: []}
    lines = [(order, product) for order, products in baskets.items() for product in products for _ in range(2)]
    accepted = spark.createDataFrame(lines, "order_id_num long, product_id_num long")
    orders = Counter(p for products in baskets.values() for p in products)
    together = Counter(pair for products in baskets.values() for pair in combinations(products, 2))
    expected = sorted((a, b, n, orders[a], orders[b]) for (a, b), n in together.items())
    for block in (4, 1000):
        assert sorted(tuple(r) for r in products_bought_together(accepted, block).collect()) == expected


def test_lost_order_lines_read_the_feed_once(spark, test_data_dir):
    plan = star.lost_order_lines(spark, f"{test_data_dir}/sf0.001")
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in text.split("Initial Plan")[0]


def test_lines_of_a_hot_product_are_split_over_tasks(spark):
    product = F.when(F.col("id") % 4 > 0, F.lit(7)).otherwise(F.col("id")).cast("string")
    lines = spark.range(40_000).select(
        F.col("id").alias("seq"), F.col("id").cast("string").alias("order_id"), F.lit("1/2/19").alias("order_date"),
        product.alias("product_id"), F.lit("5").alias("customer_id"), F.uuid().alias("customer_name"), F.lit("x").alias("gender"),
        F.lit(1).alias("quantity_ordered"), F.lit("2019-01-02").cast("timestamp").alias("landed_at")).repartition(8)
    master = spark.range(4_000).select(
        F.col("id").alias("master_seq"), F.col("id").cast("string").alias("product_id"), F.lit("p").alias("product_name"),
        F.lit("2$").alias("product_price"), F.lit(1).cast("long").alias("supplier_id"), F.lit("s").alias("supplier_name"),
        F.lit(1).cast("long").alias("store_id"), F.lit("t").alias("store_name"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        found = classify_lines(lines, master_first_per_product(master))
        assert len(found.where("product_id_num = 7 and sales = 2").collect()) == 30_000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
