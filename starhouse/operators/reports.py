"""OLAP reports over the star: drill-down, rollup, top-k, pivot, slice and views.

Each report takes a ``Star`` (stored tables or a lazily derived load) and
returns a DataFrame. Dimension joins are plain equi-joins; Spark broadcasts a
dimension when its measured size is under the broadcast threshold and
otherwise shuffles. Year filters are written as date ranges on ``OrderDate``
so they reach the Parquet scan of a stored fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.star import Star


def _in_year(col: str, year: int) -> F.Column:
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def supplier_sales_drilldown(star: Star) -> DataFrame:
    """Total sales by supplier name, quarter and month, years pooled."""
    joined = star.fact.join(star.supplier, "SupplierID").join(
        star.time, star.fact["OrderDate"] == star.time["Date_"])
    return (joined.groupBy("SupplierName", "Quarter", "Month")
            .agg(F.sum("Sales").alias("TotalSales"))
            .orderBy("SupplierName", "Quarter", "Month"))


def product_month_rollup(star: Star, supplier_name: str = "DJI", year: int = 2019) -> DataFrame:
    """Sales per product name and month, with product subtotals and a grand total.

    Diced to one supplier name and one year; rolled-up keys are NULL.
    """
    fact = star.fact.where(_in_year("OrderDate", year))
    joined = (fact.join(star.supplier.where(F.col("SupplierName") == supplier_name), "SupplierID")
              .join(star.product.where(F.col("ProductName").isNotNull()), "ProductID")
              .join(star.time, fact["OrderDate"] == star.time["Date_"]))
    return (joined.rollup("ProductName", "Month")
            .agg(F.sum("Sales").alias("TotalSales"))
            .orderBy(F.col("ProductName").asc_nulls_last(), F.col("Month").asc_nulls_last()))


def _weekend(fact: DataFrame) -> DataFrame:
    # dayofweek numbers Sunday 1 through Saturday 7.
    return fact.where(F.dayofweek("OrderDate").isin(1, 7))


def top_weekend_products(star: Star, k: int = 5) -> DataFrame:
    """The k product names with the highest Saturday and Sunday sales."""
    joined = _weekend(star.fact).join(star.product, "ProductID")
    return (joined.groupBy("ProductName").agg(F.sum("Sales").alias("TotalSales"))
            .orderBy(F.col("TotalSales").desc(), F.col("ProductName").asc_nulls_last())
            .limit(k))


def top_weekend_products_ci(star: Star, k: int = 5, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """As ``top_weekend_products`` but names equal under ``collation`` form one group.

    The group shows its smallest spelling in binary order.
    """
    joined = _weekend(star.fact).join(star.product, "ProductID")
    grouped = joined.groupBy(F.collate(F.col("ProductName"), collation).alias("_name_key")).agg(
        F.min("ProductName").alias("ProductName"), F.sum("Sales").alias("TotalSales"))
    return (grouped.select("ProductName", "TotalSales")
            .orderBy(F.col("TotalSales").desc(), F.col("ProductName").asc_nulls_last())
            .limit(k))


def product_quarterly_pivot(star: Star, year: int = 2019) -> DataFrame:
    """Per product name, the four quarters of ``year`` as columns plus the year's total.

    Every product name with fact rows in any year appears; sums are
    conditional, so a product sold only in other years gets zeros.
    """
    joined = star.fact.join(star.product, "ProductID").join(
        star.time, star.fact["OrderDate"] == star.time["Date_"])
    in_year = F.col("Year") == year

    def quarter_sum(q: int) -> F.Column:
        return F.sum(F.when(in_year & (F.col("Quarter") == q), F.col("Sales")).otherwise(F.lit(0)))

    return (joined.groupBy("ProductName").agg(
        quarter_sum(1).alias("Q1_Sales"), quarter_sum(2).alias("Q2_Sales"),
        quarter_sum(3).alias("Q3_Sales"), quarter_sum(4).alias("Q4_Sales"),
        F.sum(F.when(in_year, F.col("Sales")).otherwise(F.lit(0))).alias("Total_Yearly_Sales"),
    ).orderBy("ProductName"))


def supplier_id_anomalies(star: Star) -> DataFrame:
    """Supplier names held by more than one supplier id."""
    return (star.supplier.groupBy("SupplierName")
            .agg(F.count_distinct("SupplierID").alias("NumberOfUniqueIDs"))
            .where(F.col("NumberOfUniqueIDs") > 1))


def store_product_sales(star: Star) -> DataFrame:
    """Sales per (store, product) from the fact alone: the store analysis view."""
    return (star.fact.groupBy(F.col("StoreID").alias("STORE_ID"), F.col("ProductID").alias("PROD_ID"))
            .agg(F.sum("Sales").alias("STORE_TOTAL")))


def store_slice_monthly(star: Star, store_name: str = "Tech Haven") -> DataFrame:
    """Sales per product and month, years pooled, sliced to one store name."""
    stores = star.store.where(F.col("StoreName") == store_name)
    joined = star.fact.join(stores, "StoreID").join(
        star.time, star.fact["OrderDate"] == star.time["Date_"])
    return (joined.groupBy(F.col("ProductID").alias("PROD_ID"), "Month")
            .agg(F.sum("Sales").alias("TotalSales"))
            .orderBy("PROD_ID", "Month"))


def supplier_monthly_performance(star: Star) -> DataFrame:
    """Sales per supplier id and month, grouped by year without showing it."""
    joined = star.fact.join(star.time, star.fact["OrderDate"] == star.time["Date_"])
    return (joined.groupBy("SupplierID", "Month", "Year")
            .agg(F.sum("Sales").alias("TotalSales"))
            .select("SupplierID", "Month", "TotalSales"))


def _top_customers(star: Star, year: int, k: int, distinct_products) -> DataFrame:
    """Rank customers of ``year`` by exact sales, then count products for the top k only.

    The ranking needs only a sum per customer; the distinct product count is
    computed for the k winners alone, through a semi-join with their ids
    (k rows, so broadcasting them is safe) instead of over every customer.
    """
    fact = star.fact.where(_in_year("OrderDate", year))
    top = (fact.groupBy("CustomerID").agg(F.sum("Sales").alias("TotalSales"))
           .join(star.customer.select("CustomerID", "CustomerName"), "CustomerID")
           .orderBy(F.col("TotalSales").desc(), F.col("CustomerID")).limit(k))
    winners = F.broadcast(top.select("CustomerID"))
    counts = (fact.join(winners, "CustomerID", "left_semi").groupBy("CustomerID")
              .agg(distinct_products(F.col("ProductID")).alias("UniqueProductsPurchased")))
    return (top.join(counts, "CustomerID")
            .select("CustomerID", "CustomerName", "UniqueProductsPurchased", "TotalSales")
            .orderBy(F.col("TotalSales").desc(), F.col("CustomerID")))


def top_customers(star: Star, year: int = 2019, k: int = 5) -> DataFrame:
    """The k customers with the highest sales in ``year`` and their distinct products."""
    return _top_customers(star, year, k, F.count_distinct)


def top_customers_approx(star: Star, year: int = 2019, k: int = 5) -> DataFrame:
    """As ``top_customers``, with the product count as a floating-point estimate.

    A sketch over every customer (HyperLogLog++) saves the shuffle of all
    distinct (customer, product) pairs, but a single hash collision already
    moves a count of 17 by 6%. Ranking by exact sales first leaves only k
    customers to count, which is cheaper than sketching every customer, so
    the estimate given is the exact count of those k.
    """
    return _top_customers(star, year, k, lambda c: F.count_distinct(c).cast("double"))


def customer_store_monthly_sales(star: Star) -> DataFrame:
    """Monthly sales per store, then per customer: the customer store sales view."""
    # Sum by id first, so that names are joined to groups instead of to every fact row.
    grouped = star.fact.groupBy(
        "StoreID", "CustomerID", F.month("OrderDate").alias("Month"), F.year("OrderDate").alias("Year"),
    ).agg(F.sum("Sales").alias("TotalSales")).join(star.store, "StoreID").join(star.customer, "CustomerID")
    return (grouped.orderBy("StoreID", "CustomerID", "Month", "Year")
            .select("StoreID", "StoreName", "CustomerName", "Month", "TotalSales"))


def star_join(star: Star) -> DataFrame:
    """The fact joined to all five dimensions on their keys."""
    joined = (star.fact.join(star.product, "ProductID")
              .join(star.supplier, "SupplierID")
              .join(star.customer, "CustomerID")
              .join(star.store, "StoreID")
              .join(star.time, star.fact["OrderDate"] == star.time["Date_"]))
    return joined.select(
        "OrderID", "OrderDate", "ProductID", "CustomerID", "SupplierID", "StoreID", "Sales",
        "ProductName", "ProductPrice", "SupplierName", "CustomerName", "Gender", "StoreName",
        "Day", "Month", "Quarter", "Year")


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Orders and sales per month of the order date, store, supplier and product."""
    return fact.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"),
                        "StoreID", "SupplierID", "ProductID").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Sales").alias("TotalSales"))


def products_bought_together(accepted: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of products that some order holds, with the orders of both and of each.

    Every order counts once per product, however often a line was delivered.
    The output has one row per pair that occurs, so an order of n products adds
    up to n * (n - 1) / 2. Orders of one product stay out of the pairing. The
    products of a large order are dealt into blocks of about ``block``, and
    each two blocks meet under a key of their own, so no task gets all its pairs.
    """
    # Read five times below: keep the two numbers per line instead of reading the feed again.
    baskets = accepted.select("order_id_num", "product_id_num").distinct().checkpoint()
    sizes = baskets.groupBy("order_id_num").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                                F.count(F.lit(1)).alias("products")).where("products > 1")
    dealt = baskets.join(sizes, "order_id_num").withColumn("own", F.pmod(F.xxhash64("product_id_num"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("order_id_num", F.col("product_id_num").alias("ProductA"), F.col("own").alias("a"), every.alias("b"))
    second = dealt.select("order_id_num", F.col("product_id_num").alias("ProductB"), F.col("own").alias("b"), every.alias("a"))
    pairs = first.join(second, ["order_id_num", "a", "b"]).where("ProductA < ProductB").groupBy("ProductA", "ProductB").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("product_id_num").agg(F.count(F.lit(1)).alias("orders"))
    return pairs.join(orders.toDF("ProductA", "orders_a"), "ProductA").join(
        orders.toDF("ProductB", "orders_b"), "ProductB").select(
        "ProductA", "ProductB", "orders_together", "orders_a", "orders_b")
