"""Jobs that read, clean, classify and enrich the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import cleanse, lines
from starhouse.plans import inputs
from starhouse.plans.inputs import (
    CLASSIFIED_LINES_CTE_SQL,
    MASTER_ONLY_RAW_CTE_SQL,
    MASTER_ROWS_CTE_SQL,
    MASTER_WITH_CHANGES_RAW_CTE_SQL,
)
from starhouse.schema import DEFAULT_MAX_YEAR


def scan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored sales line, replayed copies included, with the declared schema."""
    return inputs.feed(spark, source_dir)


def scan_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product master row as stored, with the declared schema."""
    return inputs.master(spark, source_dir)


def scan_master_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every master row inserted while the feed runs, with the declared schema."""
    return inputs.changes(spark, source_dir)


def clean_master_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master price text read as a number per master row."""
    return cleanse.clean_master_prices(inputs.master(spark, source_dir))


def clean_order_dates(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Clean order date and date status per distinct seq."""
    return cleanse.clean_order_dates(inputs.feed(spark, source_dir), max_year)


def cast_transaction_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids read as integers and quantity defaulted per distinct seq."""
    return cleanse.cast_transaction_keys(inputs.feed(spark, source_dir))


def master_first_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master row per product id: the lowest master_seq."""
    return inputs.master_first(spark, source_dir)


def effective_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master data after every inserted change, first row per product id."""
    return inputs.effective(spark, source_dir)


def rejected_transactions(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Distinct lines that cannot be loaded, with the first reason that applies."""
    return lines.rejected_transactions(inputs.classified(spark, source_dir, max_year))


def accepted_transactions(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Distinct clean lines that meet their master row, with the sales measure."""
    return lines.accepted_transactions(inputs.classified(spark, source_dir, max_year))


def reject_reason_summary(spark: SparkSession, source_dir: str, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Rejected distinct lines counted per reason."""
    rejected = lines.rejected_lines(inputs.classified(spark, source_dir, max_year))
    return rejected.groupBy("reject_reason").agg(F.count_distinct("seq").alias("rejected_rows"))


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines joined to the master row of their product."""
    return lines.enrich_transactions(inputs.feed(spark, source_dir), inputs.master_first(spark, source_dir))


def unmatched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines with a readable product id that no master row lists."""
    return lines.unmatched_transactions(inputs.feed(spark, source_dir), inputs.master_first(spark, source_dir))


def sales_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measure of every enriched line with a readable price."""
    return lines.sales_measure(enrich_transactions(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each job, over the source tables as views.

SCAN_TRANSACTIONS_SQL = "SELECT * FROM txn_feed"
SCAN_MASTER_SQL = "SELECT * FROM product_master"
SCAN_MASTER_CHANGES_SQL = "SELECT * FROM master_changes"

CLEAN_MASTER_PRICES_SQL = r"""
SELECT master_seq, product_id, product_price, price, price IS NOT NULL AS price_ok
FROM (
    SELECT *,
        CASE WHEN instr(product_price, '$') > 0
              AND regexp_extract(split_part(product_price, '$', 1), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
             THEN TRY_CAST(regexp_extract(split_part(product_price, '$', 1), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS price
    FROM product_master)
"""

_DATE_STATUS_SQL = """
    CASE WHEN NOT date_well_formed THEN 'bad_date_format'
         WHEN parsed_date IS NULL THEN 'bad_calendar_date'
         WHEN year(parsed_date) > 2046 THEN 'year_out_of_range'
         ELSE 'ok' END"""

CLEAN_ORDER_DATES_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + f"""
SELECT seq, order_date,
       CASE WHEN {_DATE_STATUS_SQL} = 'ok' THEN parsed_date END AS order_date_clean,
       {_DATE_STATUS_SQL} AS date_status
FROM dated
"""

CAST_TRANSACTION_KEYS_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT seq, order_id_num, product_id_num, customer_id_num,
       order_id_num IS NOT NULL AND product_id_num IS NOT NULL AND customer_id_num IS NOT NULL AS ids_ok,
       quantity
FROM parsed
"""

MASTER_FIRST_PER_PRODUCT_SQL = "WITH " + MASTER_ONLY_RAW_CTE_SQL + MASTER_ROWS_CTE_SQL + """
SELECT product_id, master_seq, product_name, product_price, price, supplier_id, supplier_name,
       store_id, store_name
FROM master_first
"""

EFFECTIVE_MASTER_SQL = "WITH " + MASTER_WITH_CHANGES_RAW_CTE_SQL + MASTER_ROWS_CTE_SQL + """
SELECT product_id, master_seq, product_name, product_price, price, supplier_id, supplier_name,
       store_id, store_name, changed_at AS listed_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY master_seq) AS rn
      FROM master_rows WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

REJECTED_TRANSACTIONS_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT seq, reject_reason, order_id, order_date, product_id, customer_id, customer_name, gender,
       quantity_ordered, landed_at
FROM classified WHERE reject_reason IS NOT NULL
"""

ACCEPTED_TRANSACTIONS_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT seq, order_id_num AS order_id, order_date_clean AS order_date, product_id_num AS product_id,
       customer_id_num AS customer_id, customer_name, gender, quantity, supplier_id, store_id,
       price, sales
FROM accepted
"""

REJECT_REASON_SUMMARY_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT reject_reason, count(*)::BIGINT AS rejected_rows
FROM classified WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

ENRICH_TRANSACTIONS_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT p.seq, p.order_id_num AS order_id, p.product_id_num AS product_id,
       p.customer_id_num AS customer_id, p.order_date, p.quantity, m.master_seq, m.product_name,
       m.price, m.supplier_id, m.supplier_name, m.store_id, m.store_name
FROM parsed p JOIN master_first m ON p.product_id_num = m.product_id
"""

UNMATCHED_TRANSACTIONS_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT seq, product_id, product_id_num
FROM parsed p
WHERE product_id_num IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM master_first m WHERE m.product_id = p.product_id_num)
"""

SALES_MEASURE_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """
SELECT p.seq, p.quantity, m.price, CAST(trunc(p.quantity * m.price) AS BIGINT) AS Sales
FROM parsed p JOIN master_first m ON p.product_id_num = m.product_id
WHERE m.price IS NOT NULL
"""
