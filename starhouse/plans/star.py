"""Jobs that derive the warehouse tables of a batch load of the whole feed.

Nothing is written here; each job returns one table of the load as a lazy
DataFrame so that Catalyst prunes everything the table does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import reports, star
from starhouse.operators.lines import accepted_lines
from starhouse.plans import inputs
from starhouse.plans.inputs import CLASSIFIED_LINES_CTE_SQL, STAR_CTE_SQL
from starhouse.schema import DEFAULT_MAX_YEAR


def fact_transactions(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Order-grain fact: the first accepted line of each order id."""
    return inputs.derived_star(spark, source_dir, max_year).fact


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sold product with its name and decimal price."""
    return inputs.derived_star(spark, source_dir).product


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per supplier id of accepted lines; the first name wins."""
    return inputs.derived_star(spark, source_dir).supplier


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer id with name and gender from its first line."""
    return inputs.derived_star(spark, source_dir).customer


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per store id of accepted lines; the first name wins."""
    return inputs.derived_star(spark, source_dir).store


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per observed order date with its calendar parts."""
    return inputs.derived_star(spark, source_dir).time


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact joined to all five dimensions."""
    return reports.star_join(inputs.stored_star(spark, source_dir))


def fact_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-grain fact: each distinct accepted line content once."""
    return star.fact_line_grain(inputs.classified(spark, source_dir))


def lost_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted lines that the order-grain fact drops, with their sales."""
    return star.lost_order_lines(inputs.classified(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """One-row audit balancing stored, distinct, accepted, rejected and fact counts and sales.

    Two independent aggregates (lines and fact) are
    stacked as (metric, value) rows and pivoted into one row, so no join is
    needed to put them side by side.
    """
    classified = inputs.classified(spark, source_dir, max_year)
    # Per distinct seq: its status and sales; copies of one seq are identical.
    per_seq = classified.groupBy(
        "seq", F.col("reject_reason").isNull().alias("accepted"), "sales"
    ).agg(F.count(F.lit(1)).alias("copies"))
    lines = per_seq.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("stored_rows"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_rows"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected_rows"),
        F.sum(F.when(F.col("accepted"), F.col("sales"))).alias("accepted_sales"),
    )
    fact = star.fact_transactions(accepted_lines(classified)).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("Sales").alias("fact_sales"),
    )

    def metrics(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value"))
                 for c in df.columns]
        return df.select(F.explode(F.array(*pairs)).alias("m")).select("m.*")

    names = ["stored_rows", "input_rows", "accepted_rows", "rejected_rows",
             "accepted_sales", "fact_rows", "fact_sales"]
    row = (metrics(lines).unionByName(metrics(fact))
           .groupBy().pivot("metric", names).agg(F.first("value")))
    zero = F.lit(0).cast("long")
    return row.select(
        F.col("stored_rows"), F.col("input_rows"),
        (F.col("stored_rows") - F.col("input_rows")).alias("replayed_copies"),
        "accepted_rows", "rejected_rows", "fact_rows",
        (F.col("accepted_rows") - F.col("fact_rows")).alias("lost_lines"),
        F.coalesce(F.col("accepted_sales"), zero).alias("accepted_sales"),
        F.coalesce(F.col("fact_sales"), zero).alias("fact_sales"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each job, over the source tables as views.

FACT_TRANSACTIONS_SQL = "WITH " + STAR_CTE_SQL + "\nSELECT * FROM fact"
DIM_PRODUCT_SQL = "WITH " + STAR_CTE_SQL + "\nSELECT * FROM product_dim"
DIM_SUPPLIER_SQL = "WITH " + STAR_CTE_SQL + "\nSELECT * FROM supplier_dim"
DIM_CUSTOMER_SQL = "WITH " + STAR_CTE_SQL + "\nSELECT * FROM customer_dim"
DIM_STORE_SQL = "WITH " + STAR_CTE_SQL + "\nSELECT * FROM store_dim"
DIM_TIME_SQL = "WITH " + STAR_CTE_SQL + "\nSELECT * FROM time_dim"

STAR_JOIN_SQL = "WITH " + STAR_CTE_SQL + """
SELECT f.OrderID, f.OrderDate, f.ProductID, f.CustomerID, f.SupplierID, f.StoreID, f.Sales,
       p.ProductName, p.ProductPrice, s.SupplierName, c.CustomerName, c.Gender, st.StoreName,
       t.Day, t.Month, t.Quarter, t.Year
FROM fact f
JOIN product_dim p ON f.ProductID = p.ProductID
JOIN supplier_dim s ON f.SupplierID = s.SupplierID
JOIN customer_dim c ON f.CustomerID = c.CustomerID
JOIN store_dim st ON f.StoreID = st.StoreID
JOIN time_dim t ON f.OrderDate = t.Date_
"""

FACT_LINE_GRAIN_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT seq AS LineSeq, order_id_num AS OrderID, order_date_clean AS OrderDate,
       product_id_num AS ProductID, customer_id_num AS CustomerID, supplier_id AS SupplierID,
       store_id AS StoreID, sales AS Sales
FROM (SELECT *, row_number() OVER (
          PARTITION BY order_id, order_date, product_id, customer_id, customer_name, gender,
                       quantity_ordered
          ORDER BY seq) AS rn
      FROM accepted)
WHERE rn = 1
"""

LOST_ORDER_LINES_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """,
chosen AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id_num ORDER BY seq) AS rn
                   FROM accepted) WHERE rn = 1
)
SELECT a.seq, a.order_id_num AS OrderID, a.product_id_num AS ProductID,
       CASE WHEN a.order_id IS NOT DISTINCT FROM c.order_id
             AND a.order_date IS NOT DISTINCT FROM c.order_date
             AND a.product_id IS NOT DISTINCT FROM c.product_id
             AND a.customer_id IS NOT DISTINCT FROM c.customer_id
             AND a.customer_name IS NOT DISTINCT FROM c.customer_name
             AND a.gender IS NOT DISTINCT FROM c.gender
             AND a.quantity_ordered IS NOT DISTINCT FROM c.quantity_ordered
            THEN 'redelivery' ELSE 'later_line' END AS kind,
       a.sales AS lost_sales
FROM accepted a JOIN chosen c ON a.order_id_num = c.order_id_num
WHERE a.seq <> c.seq
"""

LOAD_RECONCILIATION_SQL = "WITH " + STAR_CTE_SQL + """
SELECT
    (SELECT count(*) FROM txn_feed)::BIGINT AS stored_rows,
    (SELECT count(*) FROM feed)::BIGINT AS input_rows,
    ((SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM feed))::BIGINT AS replayed_copies,
    (SELECT count(*) FROM accepted)::BIGINT AS accepted_rows,
    (SELECT count(*) FROM classified WHERE reject_reason IS NOT NULL)::BIGINT AS rejected_rows,
    (SELECT count(*) FROM fact)::BIGINT AS fact_rows,
    ((SELECT count(*) FROM accepted) - (SELECT count(*) FROM fact))::BIGINT AS lost_lines,
    (SELECT coalesce(sum(sales), 0) FROM accepted)::BIGINT AS accepted_sales,
    (SELECT coalesce(sum(Sales), 0) FROM fact)::BIGINT AS fact_sales
"""
