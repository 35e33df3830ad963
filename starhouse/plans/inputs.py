"""Source readers and the classified feed shared by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.cleanse import effective_master, master_as_of, master_first_per_product
from starhouse.operators.lines import classify_lines
from starhouse.operators.star import Star, build_star
from starhouse.schema import DEFAULT_MAX_YEAR
from starhouse.session import checkpoint_root, new_work_dir, path_exists, stored_files
from starhouse.sources.readers import scan_master, scan_master_changes, scan_transactions, source_path
from starhouse.warehouse import Warehouse


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_transactions(spark, source_path(source_dir, "txn_feed"))


def master(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_master(spark, source_path(source_dir, "product_master"))


def changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_master_changes(spark, source_path(source_dir, "master_changes"))


def master_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return master_first_per_product(master(spark, source_dir))


def effective(spark: SparkSession, source_dir: str) -> DataFrame:
    return effective_master(master(spark, source_dir), changes(spark, source_dir))


def classified(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Every feed row classified against the first master row of its product."""
    return classify_lines(feed(spark, source_dir), master_first(spark, source_dir), max_year)


def classified_live(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Every feed row classified against the master in force when it landed."""
    intervals = master_as_of(master(spark, source_dir), changes(spark, source_dir))
    return classify_lines(feed(spark, source_dir), intervals, max_year, as_of="landed_at")


def derived_star(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> Star:
    """The star of a batch load of the whole feed, derived lazily (nothing written)."""
    return build_star(classified(spark, source_dir, max_year))


SOURCE_TABLES = ("txn_feed", "product_master")


def _snapshot(spark: SparkSession, source_dir: str) -> str:
    """A digest of the source files' paths, lengths and modification times, taken in a distributed step."""
    files = stored_files(spark, *(source_path(source_dir, t) for t in SOURCE_TABLES))
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}"


def stored_warehouse(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> Warehouse:
    """The warehouse holding the batch load of ``source_dir``.

    The load runs once per snapshot of the source files. A register under the
    shared checkpoint folder names the finished warehouses, so later calls, also
    from other applications, reuse them: each report reads only the fact and the
    dimensions it joins, with filters pushed into those scans. Callers only
    read it (or refresh the snapshot table, which no load reads).
    """
    shared = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    name = hashlib.sha256(repr((source_dir.rstrip("/"), max_year, _snapshot(spark, source_dir))).encode()).hexdigest()[:24]
    entry = f"{shared}/loaded-warehouses/{name}"
    if not path_exists(spark, f"{entry}/_SUCCESS"):
        wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
        wh.load(classified(spark, source_dir, max_year), count=False)
        # Of two applications that load at the same time both may register; each warehouse is complete.
        spark.createDataFrame([(wh.root,)], "root string").write.mode("append").parquet(entry)
    return Warehouse(spark, spark.read.schema("root string").parquet(entry).agg(F.min("root")).first()[0])


def stored_star(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> Star:
    """The stored star of the batch load of ``source_dir`` (see ``stored_warehouse``)."""
    return stored_warehouse(spark, source_dir, max_year).star()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for testing the jobs above against an
# independent formulation. Each constant is a WITH clause over the source
# tables registered as views under their own names; a query appends its
# final SELECT. In DuckDB, dayofweek numbers Sunday 0 and Saturday 6, and a
# double-to-integer cast rounds, so truncation uses trunc().

# The initial master rows alone, or together with the inserted changes.
MASTER_ONLY_RAW_CTE_SQL = r"""
master_rows_raw AS (
    SELECT *, NULL::TIMESTAMPTZ AS changed_at FROM product_master
)"""

MASTER_WITH_CHANGES_RAW_CTE_SQL = r"""
master_rows_raw AS (
    SELECT *, NULL::TIMESTAMPTZ AS changed_at FROM product_master
    UNION ALL BY NAME
    SELECT * FROM master_changes
)"""

# Master rows with the product id read, the price parsed and NULL ids as 0,
# then the first row per product id.
MASTER_ROWS_CTE_SQL = r""",
master_rows AS (
    SELECT
        CASE WHEN regexp_extract(product_id, '^\s*([+-]?[0-9]+)\s*$', 1) <> ''
             THEN TRY_CAST(regexp_extract(product_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS product_id,
        master_seq, product_name, product_price,
        CASE WHEN instr(product_price, '$') > 0
              AND regexp_extract(split_part(product_price, '$', 1), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
             THEN TRY_CAST(regexp_extract(split_part(product_price, '$', 1), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS price,
        coalesce(supplier_id, 0) AS supplier_id, supplier_name,
        coalesce(store_id, 0) AS store_id, store_name, changed_at
    FROM master_rows_raw
),
master_first AS (
    SELECT product_id, master_seq, product_name, product_price, price, supplier_id,
           supplier_name, store_id, store_name
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY master_seq) AS rn
          FROM master_rows WHERE product_id IS NOT NULL)
    WHERE rn = 1
)"""

CLASSIFIED_LINES_CTE_SQL = MASTER_ONLY_RAW_CTE_SQL + MASTER_ROWS_CTE_SQL + r""",
feed AS (SELECT DISTINCT * FROM txn_feed),
parsed AS (
    SELECT f.*,
        CASE WHEN regexp_extract(order_id, '^\s*([+-]?[0-9]+)\s*$', 1) <> ''
             THEN TRY_CAST(regexp_extract(order_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS order_id_num,
        CASE WHEN regexp_extract(product_id, '^\s*([+-]?[0-9]+)\s*$', 1) <> ''
             THEN TRY_CAST(regexp_extract(product_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS product_id_num,
        CASE WHEN regexp_extract(customer_id, '^\s*([+-]?[0-9]+)\s*$', 1) <> ''
             THEN TRY_CAST(regexp_extract(customer_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS customer_id_num,
        coalesce(regexp_full_match(split_part(order_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'), false) AS date_well_formed,
        split_part(order_date, ' ', 1) AS date_part,
        coalesce(quantity_ordered, 0) AS quantity
    FROM feed f
),
dated AS (
    SELECT *,
        CASE WHEN date_well_formed THEN TRY_CAST(
            '20' || split_part(date_part, '/', 3) || '-' || lpad(split_part(date_part, '/', 1), 2, '0')
            || '-' || lpad(split_part(date_part, '/', 2), 2, '0') AS DATE) END AS parsed_date
    FROM parsed
),
classified AS (
    SELECT d.*, m.master_seq, m.product_name, m.price, m.supplier_id, m.supplier_name,
        m.store_id, m.store_name,
        CASE WHEN d.order_id_num IS NULL OR d.product_id_num IS NULL OR d.customer_id_num IS NULL THEN 'bad_id'
             WHEN NOT d.date_well_formed THEN 'bad_date_format'
             WHEN d.parsed_date IS NULL THEN 'bad_calendar_date'
             WHEN year(d.parsed_date) > 2046 THEN 'year_out_of_range'
             WHEN m.master_seq IS NULL THEN 'no_master'
             WHEN m.price IS NULL THEN 'bad_price' END AS reject_reason
    FROM dated d LEFT JOIN master_first m ON d.product_id_num = m.product_id
),
accepted AS (
    SELECT *, parsed_date AS order_date_clean, CAST(trunc(quantity * price) AS BIGINT) AS sales
    FROM classified WHERE reject_reason IS NULL
)"""

STAR_CTE_SQL = CLASSIFIED_LINES_CTE_SQL + r""",
fact AS (
    SELECT order_id_num AS OrderID, order_date_clean AS OrderDate, product_id_num AS ProductID,
           customer_id_num AS CustomerID, supplier_id AS SupplierID, store_id AS StoreID, sales AS Sales
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id_num ORDER BY seq) AS rn FROM accepted)
    WHERE rn = 1
),
product_dim AS (
    SELECT product_id_num AS ProductID, product_name AS ProductName,
           CAST(price AS DECIMAL(10, 2)) AS ProductPrice
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id_num ORDER BY seq) AS rn FROM accepted)
    WHERE rn = 1
),
supplier_dim AS (
    SELECT supplier_id AS SupplierID, supplier_name AS SupplierName
    FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY seq) AS rn FROM accepted)
    WHERE rn = 1
),
customer_dim AS (
    SELECT customer_id_num AS CustomerID, customer_name AS CustomerName, gender AS Gender
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id_num ORDER BY seq) AS rn FROM accepted)
    WHERE rn = 1
),
store_dim AS (
    SELECT store_id AS StoreID, store_name AS StoreName
    FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY seq) AS rn FROM accepted)
    WHERE rn = 1
),
time_dim AS (
    SELECT DISTINCT order_date_clean AS Date_, CAST(day(order_date_clean) AS INTEGER) AS Day,
           CAST(month(order_date_clean) AS INTEGER) AS Month,
           CAST(quarter(order_date_clean) AS INTEGER) AS Quarter,
           CAST(year(order_date_clean) AS INTEGER) AS Year
    FROM accepted
)"""
