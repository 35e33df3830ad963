"""The whole load and every report on the hand-built fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.operators import reports, suppliers
from starhouse.operators.cleanse import master_first_per_product
from starhouse.operators.integrity import check_integrity
from starhouse.operators.lines import accepted_transactions, classify_lines, rejected_transactions
from starhouse.operators.star import Star, build_star, fact_line_grain, lost_order_lines, quarantine_rows
from tests.fixture_tables import EXPECTED_REASONS, feed_df, master_df


@pytest.fixture(scope="module")
def loaded(spark):
    feed, master = feed_df(spark), master_df(spark)
    master_first = master_first_per_product(master)
    classified = classify_lines(feed, master_first).cache()
    return feed, master, master_first, classified, build_star(classified)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()) if cols else
                  (tuple(r) for r in df.collect()), key=repr)


def test_rejects_and_accepts(loaded):
    _, _, _, classified, _ = loaded
    rejected = {r.seq: r.reject_reason for r in rejected_transactions(classified).collect()}
    assert rejected == EXPECTED_REASONS
    accepted = accepted_transactions(classified)
    assert sorted(r.seq for r in accepted.collect()) == [1, 2, 3, 4, 5, 6, 10, 14]
    sales = {r.seq: r.sales for r in accepted.collect()}
    assert sales[1] == 1599 and sales[2] == 114 and sales[6] == 35 and sales[10] == 0


def test_star_tables(loaded):
    *_, star = loaded
    fact = {r.OrderID: (r.OrderDate, r.ProductID, r.CustomerID, r.SupplierID, r.StoreID, r.Sales)
            for r in star.fact.collect()}
    assert fact == {
        1: (dt.date(2019, 4, 20), 101, 10, 1, 1, 1599),
        2: (dt.date(2019, 4, 7), 102, 11, 2, 1, 114),
        3: (dt.date(2019, 7, 1), 103, 10, 3, 2, 150),
        4: (dt.date(2020, 4, 15), 101, 11, 1, 1, 799),
        5: (dt.date(2020, 1, 6), 104, 12, 2, 2, 35),
        9: (dt.date(2019, 12, 31), 101, 10, 1, 1, 0),
    }
    assert rows(star.product, "ProductID", "ProductName") == [
        (101, "Drone"), (102, "Cable"), (103, "Gimbal"), (104, "Mouse")]
    assert {r.ProductID: str(r.ProductPrice) for r in star.product.collect()} == {
        101: "799.99", 102: "4.60", 103: "150.00", 104: "11.95"}
    assert rows(star.supplier) == [(1, "DJI"), (2, "Voltix"), (3, "DJI")]
    assert rows(star.customer) == [(10, "Ada", "Female"), (11, "Bo", "Male"), (12, "Cy", "Male")]
    assert rows(star.store) == [(1, "Tech Haven"), (2, "Gadget Hub")]
    assert star.time.count() == 6
    assert rows(star.time.where(F.col("Date_") == dt.date(2019, 4, 20))) == [
        (dt.date(2019, 4, 20), 20, 4, 2, 2019)]


def test_quarantine_and_lost_lines(loaded):
    *_, classified, star = loaded
    q = quarantine_rows(classified)
    assert sorted(r.seq for r in q.collect()) == sorted(EXPECTED_REASONS)
    lost = {r.seq: (r.kind, r.lost_sales) for r in lost_order_lines(classified).collect()}
    assert lost == {3: ("later_line", 150), 14: ("redelivery", 1599)}
    line_grain = fact_line_grain(classified)
    assert sorted(r.LineSeq for r in line_grain.collect()) == [1, 2, 3, 4, 5, 6, 10]
    # The fact plus the lost lines carries all accepted sales.
    acc = accepted_transactions(classified).agg(F.sum("sales")).first()[0]
    fact_sales = star.fact.agg(F.sum("Sales")).first()[0]
    assert fact_sales == 2697 and fact_sales + 150 + 1599 == acc


def test_reports(loaded):
    *_, star = loaded
    assert [tuple(r) for r in reports.supplier_sales_drilldown(star).collect()] == [
        ("DJI", 2, 4, 2398), ("DJI", 3, 7, 150), ("DJI", 4, 12, 0), ("Voltix", 1, 1, 35), ("Voltix", 2, 4, 114)]
    assert [tuple(r) for r in reports.product_month_rollup(star).collect()] == [
        ("Drone", 4, 1599), ("Drone", 12, 0), ("Drone", None, 1599),
        ("Gimbal", 7, 150), ("Gimbal", None, 150), (None, None, 1749)]
    assert [tuple(r) for r in reports.top_weekend_products(star).collect()] == [("Drone", 1599), ("Cable", 114)]
    assert [tuple(r) for r in reports.product_quarterly_pivot(star).collect()] == [
        ("Cable", 0, 114, 0, 0, 114), ("Drone", 0, 1599, 0, 0, 1599),
        ("Gimbal", 0, 0, 150, 0, 150), ("Mouse", 0, 0, 0, 0, 0)]
    assert rows(reports.supplier_id_anomalies(star)) == [("DJI", 2)]
    assert rows(reports.store_product_sales(star)) == [(1, 101, 2398), (1, 102, 114), (2, 103, 150), (2, 104, 35)]
    assert [tuple(r) for r in reports.store_slice_monthly(star).collect()] == [
        (101, 4, 2398), (101, 12, 0), (102, 4, 114)]
    assert rows(reports.supplier_monthly_performance(star)) == sorted(
        [(1, 4, 799), (1, 4, 1599), (1, 12, 0), (2, 1, 35), (2, 4, 114), (3, 7, 150)], key=repr)
    assert [tuple(r) for r in reports.top_customers(star).collect()] == [(10, "Ada", 2, 1749), (11, "Bo", 1, 114)]
    approx = [tuple(r) for r in reports.top_customers_approx(star).collect()]
    assert approx == [(10, "Ada", 2.0, 1749), (11, "Bo", 1.0, 114)]
    assert sorted(tuple(r) for r in reports.customer_store_monthly_sales(star).collect()) == sorted([
        (1, "Tech Haven", "Ada", 4, 1599), (1, "Tech Haven", "Ada", 12, 0), (1, "Tech Haven", "Bo", 4, 114),
        (1, "Tech Haven", "Bo", 4, 799), (2, "Gadget Hub", "Ada", 7, 150), (2, "Gadget Hub", "Cy", 1, 35)])
    assert reports.star_join(star).count() == 6


def test_top_k_limits_and_ties(spark, loaded):
    *_, star = loaded
    assert reports.top_weekend_products(star, k=1).count() == 1
    assert reports.top_customers(star, year=2018).count() == 0


def test_rekey_suppliers(loaded):
    _, _, master_first, classified, star = loaded
    rekey = suppliers.rekey_suppliers(master_first)
    assert rows(rekey) == sorted([(1, "DJI", 1), (2, "Voltix", 2), (3, "DJI", 3), (2, "Clicko", 6),
                                  (4, "Lumo", 4), (5, "Idle", 5)], key=repr)
    fact = {r.OrderID: r.SupplierID for r in suppliers.fact_rekeyed_suppliers(star.fact, master_first, rekey).collect()}
    assert fact == {1: 1, 2: 2, 3: 3, 4: 1, 5: 6, 9: 1}
    assert rows(suppliers.dim_supplier_rekeyed(classified, rekey)) == [
        (1, "DJI"), (2, "Voltix"), (3, "DJI"), (6, "Clicko")]
    groups = {r.SupplierID: (r.group_id, r.group_size)
              for r in suppliers.supplier_identity_groups(master_first).collect()}
    assert groups == {1: (1, 2), 3: (1, 2), 2: (2, 1), 4: (4, 1), 5: (5, 1)}


def test_integrity_counts_violations(spark, loaded):
    *_, star = loaded
    # A repeated product, a NULL store key, and a fact row with unknown members.
    product = star.product.unionByName(star.product.where(F.col("ProductID") == 101))
    store = star.store.unionByName(spark.createDataFrame([(None, "Nowhere")], "StoreID long, StoreName string"))
    orphan = spark.createDataFrame([(99, dt.date(2019, 1, 1), 555, 77, 9, 8, 1)], star.fact.schema)
    broken = Star(fact=star.fact.unionByName(orphan), product=product, supplier=star.supplier,
                  customer=star.customer, store=store, time=star.time)
    got = {r.constraint_name: r.violations for r in check_integrity(broken).collect()}
    assert got == {"pk_product_dim": 2, "pk_supplier_dim": 0, "pk_customer_dim": 0, "pk_store_dim": 1,
                   "pk_time_dim": 0, "pk_transactions_fact": 0, "fk_fact_product": 1, "fk_fact_customer": 1,
                   "fk_fact_time": 1, "fk_fact_store": 1, "fk_fact_supplier": 1}
