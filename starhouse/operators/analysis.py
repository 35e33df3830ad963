"""Analyses of the sales fact: cube, retention, visits, unusual days, likely duplicate names, forecast.

Each first reduces the fact or the lines to the finest totals it needs, in one
pass with partial aggregation. Windows then run over those totals (a row per
store and day, or per customer and month), never over single sales, so that
even the largest customer or store is a short group.
"""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.star import Star

CUBE_LEVELS = ("Year", "Month", "StoreID", "SupplierID")


def sales_cube(fact: DataFrame) -> DataFrame:
    """Orders and sales at all 16 combinations of year, month, store and supplier; a column left out is NULL.

    The fact is read once for the finest totals, and the cube is built from those.
    """
    finest = fact.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"), "StoreID", "SupplierID").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Sales").alias("TotalSales"))
    return finest.cube(*CUBE_LEVELS).agg(F.sum("Orders").alias("Orders"), F.sum("TotalSales").alias("TotalSales"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first order and months since then: customers who ordered, and their sales."""
    month = F.trunc("OrderDate", "month")
    monthly = fact.groupBy("CustomerID", month.alias("month")).agg(F.sum("Sales").alias("sales"))
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    later = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("TotalSales"))
    started = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_later", started.alias("cohort_customers"), "active_customers", "TotalSales")


def customer_visits(lines: DataFrame, max_gap: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Each customer's purchases grouped into visits, which end when nothing lands for longer than ``max_gap``.

    ``lines`` is the line-grain fact with ``landed_at``. Lines of one customer
    that land within one period of the length ``max_gap`` always share a visit,
    so they are totalled first, and only periods are put in order. The totals
    per order are stored, as both the periods and the orders of a visit follow
    from them.
    """
    gap = F.lit(max_gap // dt.timedelta(microseconds=1)).cast("long")
    landed = F.unix_micros("landed_at")
    bought = lines.groupBy("CustomerID", (landed - F.pmod(landed, gap)).alias("period"), "OrderID").agg(
        F.min("landed_at").alias("start"), F.max("landed_at").alias("end"), F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("sales")).checkpoint()
    periods = bought.groupBy("CustomerID", "period").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    order = Window.partitionBy("CustomerID").orderBy("period")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    visits = periods.withColumn("begins", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn("visit", F.sum("begins").over(order))
    # An order can reach over several periods of a visit and counts once.
    orders = bought.select("CustomerID", "period", "OrderID").join(
        visits.select("CustomerID", "period", "visit"), ["CustomerID", "period"]).select("CustomerID", "visit", "OrderID").distinct().groupBy(
        "CustomerID", "visit").agg(F.count(F.lit(1)).alias("Orders"))
    totals = visits.groupBy("CustomerID", "visit").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("lines").alias("lines"), F.sum("sales").alias("TotalSales"))
    return totals.join(orders, ["CustomerID", "visit"]).select(
        "CustomerID", "visit_start", "visit_end", "lines", "Orders", "TotalSales")


def store_days(fact: DataFrame) -> DataFrame:
    """Sales of every store on every calendar day from its first to its last order date, 0 where it sold nothing."""
    daily = fact.groupBy("StoreID", "OrderDate").agg(F.sum("Sales").alias("TotalSales"))
    days = daily.groupBy("StoreID").agg(F.min("OrderDate").alias("low"), F.max("OrderDate").alias("high")).select(
        "StoreID", F.explode(F.sequence("low", "high")).alias("OrderDate"))
    return days.join(daily, ["StoreID", "OrderDate"], "left").fillna(0, ["TotalSales"])


def _median(values: Column, n: int) -> Column:
    """The median of an array of ``n`` values."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def unusual_store_days(fact: DataFrame, factor: float = 10, days: int = 28) -> DataFrame:
    """Days whose sales differ from the median of the ``days`` before by more than ``factor`` median deviations."""
    before = Window.partitionBy("StoreID").orderBy("OrderDate").rowsBetween(-days, -1)
    judged = store_days(fact).withColumn("before", F.collect_list("TotalSales").over(before)).where(F.size("before") == days)
    judged = judged.withColumn("median_sales", _median(F.col("before"), days))
    judged = judged.withColumn("deviation", _median(F.transform("before", lambda x: F.abs(x - F.col("median_sales"))), days))
    return judged.where((F.col("deviation") > 0) & (F.abs(F.col("TotalSales") - F.col("median_sales")) > factor * F.col("deviation"))).select(
        "StoreID", "OrderDate", "TotalSales", "median_sales", "deviation")


def likely_duplicate_names(names: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of different names in ``names`` (one row per id) that at most ``max_edits`` edits tell apart.

    Case and extra spaces do not count. Names within n edits of each other are
    equal after up to n deletions in each, so names are joined on hashes of what
    deletions leave of them. Only real candidates meet, however common their
    parts are; the exact distance decides.
    """
    plain = F.trim(F.regexp_replace(F.lower("Name"), " +", " "))
    distinct = names.where("Name is not null").groupBy("Name").agg(F.count(F.lit(1)).alias("ids")).withColumn("plain", plain)
    rests = F.array("plain")
    for _ in range(max_edits):
        # Without its i-th character; an empty rest stays as it is.
        rests = F.array_distinct(F.flatten(F.transform(rests, lambda name: F.concat(F.array(name), F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
            lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))))))
    keyed = distinct.withColumn("rest", F.explode(F.transform(rests, lambda name: F.xxhash64(name))))
    first = keyed.select("rest", F.col("Name").alias("NameA"), F.col("plain").alias("plain_a"), F.col("ids").alias("ids_a"))
    second = keyed.select("rest", F.col("Name").alias("NameB"), F.col("plain").alias("plain_b"), F.col("ids").alias("ids_b"))
    distance = F.levenshtein("plain_a", "plain_b", max_edits)
    return first.join(second, "rest").where("NameA < NameB").withColumn("distance", distance).where("distance >= 0").select(
        "NameA", "NameB", "distance", "ids_a", "ids_b").distinct()


def duplicate_names(star: Star, max_edits: int = 1) -> DataFrame:
    """``likely_duplicate_names`` of customers and of suppliers."""
    customers = likely_duplicate_names(star.customer.select(F.col("CustomerName").alias("Name")), max_edits)
    suppliers = likely_duplicate_names(star.supplier.select(F.col("SupplierName").alias("Name")), max_edits)
    return customers.select(F.lit("CUSTOMER_DIM").alias("table_name"), "*").unionByName(
        suppliers.select(F.lit("SUPPLIER_DIM").alias("table_name"), "*"))


def forecast_store_sales(fact: DataFrame, weeks: int = 8) -> DataFrame:
    """Each store's expected sales on every day of the coming month, with a range that held four days of five.

    The coming month follows the last one with at least half as many orders as
    the median month, so stray dates far ahead do not move it. A forecast is the
    store's daily mean over the last ``weeks`` weeks, times the share its weekday
    has over a year, times how the same month of the year before compared with
    the weeks before it. The range comes from how far the same rule, without the
    yearly part, was off in those weeks. Stores without sales in them have no forecast.
    """
    # One row per calendar month.
    months = fact.groupBy(F.trunc("OrderDate", "month").alias("month")).count().collect()
    regular = [m.month for m in months if m["count"] >= median(m["count"] for m in months) / 2]
    coming = F.add_months(F.lit(max(regular, default=None)).cast("date"), 1)
    days = store_days(fact.where(F.col("OrderDate") < coming)).withColumn("age", F.datediff(coming, "OrderDate")).where("age <= 730")
    span, weekday = weeks * 7, F.dayofweek("OrderDate").alias("weekday")
    mean = lambda condition: F.sum(F.when(condition, F.col("TotalSales")))
    year_before = F.add_months(coming, -12)
    level = days.groupBy("StoreID").agg(
        (mean(F.col("age") <= span) / span).alias("level"), (mean(F.col("age") <= 364) / F.count_if(F.col("age") <= 364)).alias("yearly"),
        F.avg(F.when((F.col("OrderDate") >= year_before) & (F.col("OrderDate") < F.add_months(coming, -11)), F.col("TotalSales"))).alias("same_month"),
        F.avg(F.when((F.col("OrderDate") < year_before) & (F.col("OrderDate") >= F.date_sub(year_before, span)), F.col("TotalSales"))).alias("weeks_before"))
    shares = days.where("age <= 364").groupBy("StoreID", weekday).agg(F.avg("TotalSales").alias("of_weekday"))
    profile = shares.join(level.where("level > 0"), "StoreID").withColumn("usual", F.col("level") * F.col("of_weekday") / F.col("yearly"))
    errors = days.where(F.col("age") <= span).select("StoreID", weekday, "TotalSales").join(profile, ["StoreID", "weekday"]).groupBy("StoreID").agg(
        F.percentile(F.abs(F.col("TotalSales") - F.col("usual")) / F.col("level"), F.lit(0.8)).alias("error"))
    yearly = F.when((F.col("weeks_before") > 0) & (F.col("same_month") > 0), F.col("same_month") / F.col("weeks_before")).otherwise(1.0)
    ahead = profile.join(errors, "StoreID").withColumn("SalesDate", F.explode(F.sequence(coming, F.last_day(coming)))).where(
        F.dayofweek("SalesDate") == F.col("weekday"))
    expected, spread = F.col("usual") * yearly, F.col("error") * F.col("level") * yearly
    return ahead.select("StoreID", "SalesDate", expected.alias("expected"), F.greatest(expected - spread, F.lit(0.0)).alias("low"),
                        (expected + spread).alias("high"))
