"""Report jobs over the star of a batch load of the whole feed.

Each job runs one report over the stored warehouse of the source folder's
batch load (``inputs.stored_star``: loaded once per snapshot of the source
files, then reused), so a report reads only the Parquet tables it joins.
``starhouse.operators.reports`` holds the reports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import reports as R
from starhouse.operators.lines import accepted_lines
from starhouse.plans import inputs
from starhouse.plans.inputs import CLASSIFIED_LINES_CTE_SQL, STAR_CTE_SQL


def supplier_sales_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by supplier name, quarter and month, years pooled."""
    return R.supplier_sales_drilldown(inputs.stored_star(spark, source_dir))


def product_month_rollup(spark: SparkSession, source_dir: str, supplier_name: str = "DJI",
                         year: int = 2019) -> DataFrame:
    """Product by month sales with subtotals, diced to one supplier name and year."""
    return R.product_month_rollup(inputs.stored_star(spark, source_dir), supplier_name, year)


def top_weekend_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top k product names by weekend sales revenue."""
    return R.top_weekend_products(inputs.stored_star(spark, source_dir), k)


def top_weekend_products_ci(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top k weekend product names, names compared ignoring case and accents."""
    return R.top_weekend_products_ci(inputs.stored_star(spark, source_dir), k)


def product_quarterly_pivot(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    """Quarterly sales of each product name for one year, as columns."""
    return R.product_quarterly_pivot(inputs.stored_star(spark, source_dir), year)


def supplier_id_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier names owning more than one supplier id."""
    return R.supplier_id_anomalies(inputs.stored_star(spark, source_dir))


def store_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per store and product from the fact alone."""
    return R.store_product_sales(inputs.stored_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in one order, from all accepted lines."""
    return R.products_bought_together(accepted_lines(inputs.classified(spark, source_dir)))


def store_slice_monthly(spark: SparkSession, source_dir: str, store_name: str = "Tech Haven") -> DataFrame:
    """Monthly product sales of one store, years pooled."""
    return R.store_slice_monthly(inputs.stored_star(spark, source_dir), store_name)


def supplier_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per supplier id, one row per year it sold."""
    return R.supplier_monthly_performance(inputs.stored_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, year: int = 2019, k: int = 5) -> DataFrame:
    """Top k customers of a year by sales, with their distinct product counts."""
    return R.top_customers(inputs.stored_star(spark, source_dir), year, k)


def top_customers_approx(spark: SparkSession, source_dir: str, year: int = 2019, k: int = 5) -> DataFrame:
    """Top k customers of a year with an estimated distinct product count."""
    return R.top_customers_approx(inputs.stored_star(spark, source_dir), year, k)


def customer_store_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per store and customer."""
    return R.customer_store_monthly_sales(inputs.stored_star(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report at its default parameters.

SUPPLIER_SALES_DRILLDOWN_SQL = "WITH " + STAR_CTE_SQL + """
SELECT s.SupplierName, t.Quarter, t.Month, sum(f.Sales)::BIGINT AS TotalSales
FROM fact f JOIN supplier_dim s ON f.SupplierID = s.SupplierID JOIN time_dim t ON f.OrderDate = t.Date_
GROUP BY s.SupplierName, t.Quarter, t.Month
ORDER BY s.SupplierName NULLS FIRST, t.Quarter, t.Month
"""

PRODUCT_MONTH_ROLLUP_SQL = "WITH " + STAR_CTE_SQL + """
SELECT p.ProductName, t.Month, sum(f.Sales)::BIGINT AS TotalSales
FROM fact f
JOIN supplier_dim s ON f.SupplierID = s.SupplierID
JOIN product_dim p ON f.ProductID = p.ProductID
JOIN time_dim t ON f.OrderDate = t.Date_
WHERE s.SupplierName = 'DJI' AND t.Year = 2019 AND p.ProductName IS NOT NULL
GROUP BY ROLLUP (p.ProductName, t.Month)
HAVING count(*) > 0
ORDER BY p.ProductName NULLS LAST, t.Month NULLS LAST
"""

TOP_WEEKEND_PRODUCTS_SQL = "WITH " + STAR_CTE_SQL + """
SELECT p.ProductName, sum(f.Sales)::BIGINT AS TotalSales
FROM fact f JOIN product_dim p ON f.ProductID = p.ProductID
WHERE dayofweek(f.OrderDate) IN (0, 6)
GROUP BY p.ProductName
ORDER BY TotalSales DESC, p.ProductName ASC NULLS LAST
LIMIT 5
"""

TOP_WEEKEND_PRODUCTS_CI_SQL = "WITH " + STAR_CTE_SQL + """
SELECT min(p.ProductName) AS ProductName, sum(f.Sales)::BIGINT AS TotalSales
FROM fact f JOIN product_dim p ON f.ProductID = p.ProductID
WHERE dayofweek(f.OrderDate) IN (0, 6)
GROUP BY lower(strip_accents(p.ProductName))
ORDER BY TotalSales DESC, ProductName ASC NULLS LAST
LIMIT 5
"""

PRODUCT_QUARTERLY_PIVOT_SQL = "WITH " + STAR_CTE_SQL + """
SELECT p.ProductName,
    sum(CASE WHEN t.Quarter = 1 AND t.Year = 2019 THEN f.Sales ELSE 0 END)::BIGINT AS Q1_Sales,
    sum(CASE WHEN t.Quarter = 2 AND t.Year = 2019 THEN f.Sales ELSE 0 END)::BIGINT AS Q2_Sales,
    sum(CASE WHEN t.Quarter = 3 AND t.Year = 2019 THEN f.Sales ELSE 0 END)::BIGINT AS Q3_Sales,
    sum(CASE WHEN t.Quarter = 4 AND t.Year = 2019 THEN f.Sales ELSE 0 END)::BIGINT AS Q4_Sales,
    sum(CASE WHEN t.Year = 2019 THEN f.Sales ELSE 0 END)::BIGINT AS Total_Yearly_Sales
FROM fact f JOIN product_dim p ON f.ProductID = p.ProductID JOIN time_dim t ON f.OrderDate = t.Date_
GROUP BY p.ProductName
ORDER BY p.ProductName NULLS FIRST
"""

SUPPLIER_ID_ANOMALIES_SQL = "WITH " + STAR_CTE_SQL + """
SELECT SupplierName, count(DISTINCT SupplierID)::BIGINT AS NumberOfUniqueIDs
FROM supplier_dim GROUP BY SupplierName HAVING count(DISTINCT SupplierID) > 1
"""

STORE_PRODUCT_SALES_SQL = "WITH " + STAR_CTE_SQL + """
SELECT StoreID AS STORE_ID, ProductID AS PROD_ID, sum(Sales)::BIGINT AS STORE_TOTAL
FROM fact GROUP BY StoreID, ProductID
"""

STORE_SLICE_MONTHLY_SQL = "WITH " + STAR_CTE_SQL + """
SELECT f.ProductID AS PROD_ID, t.Month, sum(f.Sales)::BIGINT AS TotalSales
FROM fact f JOIN store_dim s ON f.StoreID = s.StoreID JOIN time_dim t ON f.OrderDate = t.Date_
WHERE s.StoreName = 'Tech Haven'
GROUP BY f.ProductID, t.Month
ORDER BY PROD_ID NULLS FIRST, t.Month NULLS FIRST
"""

SUPPLIER_MONTHLY_PERFORMANCE_SQL = "WITH " + STAR_CTE_SQL + """
SELECT f.SupplierID, t.Month, sum(f.Sales)::BIGINT AS TotalSales
FROM fact f JOIN time_dim t ON f.OrderDate = t.Date_
GROUP BY f.SupplierID, t.Month, t.Year
"""

TOP_CUSTOMERS_SQL = "WITH " + STAR_CTE_SQL + """
SELECT f.CustomerID, c.CustomerName, count(DISTINCT f.ProductID)::BIGINT AS UniqueProductsPurchased,
       sum(f.Sales)::BIGINT AS TotalSales
FROM fact f JOIN customer_dim c ON f.CustomerID = c.CustomerID
WHERE year(f.OrderDate) = 2019
GROUP BY f.CustomerID, c.CustomerName
ORDER BY TotalSales DESC, f.CustomerID
LIMIT 5
"""

CUSTOMER_STORE_MONTHLY_SALES_SQL = "WITH " + STAR_CTE_SQL + """
SELECT StoreID, StoreName, CustomerName, Month, TotalSales FROM (
    SELECT f.StoreID, s.StoreName, f.CustomerID, c.CustomerName,
           CAST(month(f.OrderDate) AS INTEGER) AS Month, year(f.OrderDate) AS Year,
           sum(f.Sales)::BIGINT AS TotalSales
    FROM fact f JOIN store_dim s ON f.StoreID = s.StoreID JOIN customer_dim c ON f.CustomerID = c.CustomerID
    GROUP BY f.StoreID, s.StoreName, f.CustomerID, c.CustomerName, month(f.OrderDate), year(f.OrderDate)
) ORDER BY StoreID, CustomerID, Month, Year
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """,
baskets AS (SELECT DISTINCT order_id_num AS o, product_id_num AS p FROM accepted),
orders AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS ProductA, b.p AS ProductB, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p JOIN orders x ON x.p = a.p JOIN orders y ON y.p = b.p
GROUP BY a.p, b.p
"""
