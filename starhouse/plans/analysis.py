"""Analyses over the stored warehouse of a source folder's batch load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import analysis as A
from starhouse.operators.star import fact_line_grain
from starhouse.plans import inputs
from starhouse.plans.inputs import CLASSIFIED_LINES_CTE_SQL, STAR_CTE_SQL
from starhouse.session import checkpoint_root, path_exists
from starhouse.warehouse import Warehouse

# 2**14 registers keep the standard error of an estimate below 1%.
SKETCH_SIZE = 14


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.stored_warehouse(spark, source_dir).read(S.FACT_TABLE)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at every combination of year, month, store and supplier."""
    return A.sales_cube(_fact(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who come back in the months after their first order."""
    return A.customer_retention(_fact(spark, source_dir))


def customer_visits(spark: SparkSession, source_dir: str, max_gap: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Purchases grouped into visits, by when their lines landed."""
    checkpoint_root(spark)  # the totals per order go there
    return A.customer_visits(fact_line_grain(inputs.classified(spark, source_dir), landed=True), max_gap)


def unusual_store_days(spark: SparkSession, source_dir: str, factor: float = 10) -> DataFrame:
    """Days on which a store's sales stand out from the four weeks before."""
    return A.unusual_store_days(_fact(spark, source_dir), factor)


def likely_duplicate_names(spark: SparkSession, source_dir: str, max_edits: int = 1) -> DataFrame:
    """Customer and supplier names that are probably misspellings of one another."""
    return A.duplicate_names(inputs.stored_star(spark, source_dir), max_edits)


def forecast_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected daily sales of each store in the coming month."""
    return A.forecast_store_sales(_fact(spark, source_dir))


# ------------------------------------------------------------ customer reach
def reach_summaries(wh: Warehouse) -> DataFrame:
    """Per month and store a sketch of its customers, stored beside the fact when first asked for.

    Sketches merge, so the summaries serve every span of months. They cover the
    fact as it is then; a warehouse that has grown needs ``store_reach_summaries`` again.
    """
    path = f"{wh.root}/CUSTOMER_REACH"
    if not path_exists(wh.spark, f"{path}/_SUCCESS"):
        store_reach_summaries(wh)
    return wh.spark.read.parquet(path)


def store_reach_summaries(wh: Warehouse) -> None:
    """Store the customer sketches of the fact, in place of older ones."""
    wh.read(S.FACT_TABLE).groupBy(F.trunc("OrderDate", "month").alias("month"), "StoreID").agg(
        F.hll_sketch_agg("CustomerID", SKETCH_SIZE).alias("customers")).write.mode("overwrite").parquet(f"{wh.root}/CUSTOMER_REACH")


def estimate_reach(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Different customers per store, and of all stores together (``StoreID`` NULL), in a span of months like 2019-01."""
    span = summaries.where(F.col("month").between(F.to_date(F.lit(f"{first_month}-01")), F.to_date(F.lit(f"{last_month}-01"))))
    stores = span.groupBy("StoreID").agg(F.hll_union_agg("customers").alias("customers"))
    every = stores.groupBy(F.lit(None).cast("long").alias("StoreID")).agg(F.hll_union_agg("customers").alias("customers"))
    return stores.unionByName(every).select("StoreID", F.hll_sketch_estimate("customers").cast("double").alias("customers"))


def customer_reach(spark: SparkSession, source_dir: str, first_month: str = "2019-01", last_month: str = "2019-12") -> DataFrame:
    """How many different customers each store reached in a span of months, from the stored summaries."""
    return estimate_reach(reach_summaries(inputs.stored_warehouse(spark, source_dir)), first_month, last_month)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each analysis at its default parameters.

SALES_CUBE_SQL = "WITH " + STAR_CTE_SQL + """
SELECT year(OrderDate)::INTEGER AS Year, month(OrderDate)::INTEGER AS Month, StoreID, SupplierID,
       count(*) AS Orders, sum(Sales)::BIGINT AS TotalSales
FROM fact GROUP BY CUBE (year(OrderDate), month(OrderDate), StoreID, SupplierID) HAVING count(*) > 0
"""

CUSTOMER_RETENTION_SQL = "WITH " + STAR_CTE_SQL + """,
cohorts AS (SELECT CustomerID, date_trunc('month', min(OrderDate)) AS cohort_month FROM fact GROUP BY CustomerID),
later AS (
    SELECT cohort_month, datediff('month', cohort_month, OrderDate)::INTEGER AS months_later, CustomerID, Sales
    FROM fact JOIN cohorts USING (CustomerID)
)
SELECT l.cohort_month::DATE, months_later, c.n AS cohort_customers, count(DISTINCT CustomerID) AS active_customers, sum(Sales)::BIGINT AS TotalSales
FROM later l JOIN (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month) c ON l.cohort_month = c.cohort_month
GROUP BY l.cohort_month, months_later, c.n
"""

CUSTOMER_VISITS_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """,
bought AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_date, product_id, customer_id, customer_name, gender,
                                                quantity_ordered ORDER BY seq) AS rn FROM accepted) WHERE rn = 1
),
begun AS (
    SELECT *, coalesce(landed_at - lag(landed_at) OVER w > INTERVAL 24 HOUR, true) AS begins
    FROM bought WINDOW w AS (PARTITION BY customer_id_num ORDER BY landed_at, seq)
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY customer_id_num ORDER BY landed_at, seq) AS visit FROM begun)
SELECT customer_id_num AS CustomerID, min(landed_at) AS visit_start, max(landed_at) AS visit_end, count(*) AS lines,
       count(DISTINCT order_id_num) AS Orders, sum(sales)::BIGINT AS TotalSales
FROM numbered GROUP BY customer_id_num, visit
"""

UNUSUAL_STORE_DAYS_SQL = "WITH " + STAR_CTE_SQL + """,
daily AS (SELECT StoreID, OrderDate, sum(Sales)::BIGINT AS TotalSales FROM fact GROUP BY StoreID, OrderDate),
days AS (
    SELECT StoreID, unnest(generate_series(min(OrderDate)::TIMESTAMP, max(OrderDate)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS OrderDate
    FROM daily GROUP BY StoreID
),
filled AS (SELECT StoreID, OrderDate, coalesce(TotalSales, 0) AS TotalSales FROM days LEFT JOIN daily USING (StoreID, OrderDate)),
judged AS (
    SELECT *, list(TotalSales) OVER w AS earlier, median(TotalSales) OVER w AS median_sales
    FROM filled WINDOW w AS (PARTITION BY StoreID ORDER BY OrderDate ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
measured AS (SELECT *, list_aggregate([abs(x - median_sales) FOR x IN earlier], 'median') AS deviation FROM judged WHERE len(earlier) = 28)
SELECT StoreID, OrderDate, TotalSales, median_sales, deviation FROM measured
WHERE deviation > 0 AND abs(TotalSales - median_sales) > 10 * deviation
"""

# The exact counts that the estimates of customer_reach approach, from the day $first to the day $last.
EXACT_REACH_SQL = "WITH " + STAR_CTE_SQL + """
SELECT StoreID, count(DISTINCT CustomerID) AS customers FROM fact
WHERE OrderDate BETWEEN $first::DATE AND $last::DATE
GROUP BY GROUPING SETS ((StoreID), ()) HAVING count(*) > 0
"""
