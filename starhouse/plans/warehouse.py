"""Jobs that write the warehouse: full and incremental loads, the quarantine,
reprocessing of rejects, report views, the store snapshot, catalog tables and
key checks.

Jobs that perform or change a load (batch, write report, insert-if-absent,
incremental merge, reprocessing) build a fresh warehouse under the session's
checkpoint folder (``starhouse.session.new_work_dir``). Jobs that only read
the warehouse of the batch load (quarantine, views, snapshot, catalog, key
checks) use the stored one (``inputs.stored_warehouse``). ``Warehouse`` holds
the loading protocol, and the functions taking a ``Warehouse`` run unchanged
against an existing one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import reports
from starhouse.operators.integrity import check_integrity as integrity_of
from starhouse.operators.cleanse import master_versions
from starhouse.operators.lines import accepted_lines, classify_lines
from starhouse.operators.star import dim_customer, fact_transactions
from starhouse.operators.star import quarantine_rows as rejected_rows
from starhouse.plans import inputs
from starhouse.session import new_work_dir
from starhouse.warehouse import Warehouse, load_counts

# Default split point between the stored and the newly landed lines of the
# incremental jobs.
DEFAULT_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# The report views: name -> SQL over the stored tables, re-read on every query.
REPORT_VIEWS_SQL = {
    "STOREANALYSIS_MV": """
        SELECT StoreID AS STORE_ID, ProductID AS PROD_ID, SUM(Sales) AS STORE_TOTAL
        FROM {fact}
        GROUP BY StoreID, ProductID""",
    "SUPPLIER_PERFORMANCE_MV": """
        SELECT f.SupplierID, t.Month, SUM(f.Sales) AS TotalSales
        FROM {fact} f JOIN {time} t ON f.OrderDate = t.Date_
        GROUP BY f.SupplierID, t.Month, t.Year""",
    "CUSTOMER_STORE_SALES_MV": """
        SELECT StoreID, StoreName, CustomerName, Month, TotalSales FROM (
            SELECT f.StoreID, s.StoreName, f.CustomerID, c.CustomerName,
                   month(f.OrderDate) AS Month, year(f.OrderDate) AS Year,
                   SUM(f.Sales) AS TotalSales
            FROM {fact} f
            JOIN {store} s ON f.StoreID = s.StoreID
            JOIN {customer} c ON f.CustomerID = c.CustomerID
            GROUP BY f.StoreID, s.StoreName, f.CustomerID, c.CustomerName,
                     month(f.OrderDate), year(f.OrderDate))
        ORDER BY StoreID, CustomerID, Month, Year""",
}


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    """A warehouse in a new folder under the checkpoint root; tables appear as loads write them."""
    return Warehouse(spark, new_work_dir(spark, name))


def loaded_warehouse(spark: SparkSession, source_dir: str, max_year: int = S.DEFAULT_MAX_YEAR) -> Warehouse:
    """A fresh warehouse holding the batch load of the whole feed."""
    wh = fresh_warehouse(spark)
    wh.load(inputs.classified(spark, source_dir, max_year), count=False)
    return wh


def batch_warehouse_load(spark: SparkSession, source_dir: str, max_year: int = S.DEFAULT_MAX_YEAR) -> DataFrame:
    """Load the whole feed into a star and quarantine; return the stored fact."""
    return loaded_warehouse(spark, source_dir, max_year).read(S.FACT_TABLE)


def write_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a load's five dimensions, then its fact; report rows written and stored."""
    wh = fresh_warehouse(spark)
    result = wh.load(inputs.classified(spark, source_dir))
    return load_counts(result, spark)


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table a batch load writes: each distinct rejected line once."""
    return inputs.stored_warehouse(spark, source_dir).read(S.QUARANTINE_TABLE)


def fact_versioned_master(spark: SparkSession, source_dir: str, max_year: int = S.DEFAULT_MAX_YEAR) -> DataFrame:
    """The order fact at the price, supplier and store in force when each line landed.

    Writes the product versions with their validity periods, the quarantine of
    lines that no version lets in, and the fact, in a fresh warehouse folder.
    """
    wh = fresh_warehouse(spark)
    versions = master_versions(inputs.master(spark, source_dir), inputs.changes(spark, source_dir))
    versions.write.parquet(f"{wh.root}/PRODUCT_VERSIONS")
    stored = spark.read.schema(versions.schema).parquet(f"{wh.root}/PRODUCT_VERSIONS")
    lines = classify_lines(inputs.feed(spark, source_dir), stored, max_year, as_of="landed_at")
    wh.append_absent(S.QUARANTINE_TABLE, rejected_rows(lines), count=False)
    fact = fact_transactions(accepted_lines(lines), version=True)
    fact.write.parquet(f"{wh.root}/VERSIONED_FACT")
    return spark.read.schema(fact.schema).parquet(f"{wh.root}/VERSIONED_FACT")


def _split(spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    classified = inputs.classified(spark, source_dir)
    t = F.lit(cutoff).cast("timestamp")
    return classified.where(F.col("landed_at") < t), classified.where(F.col("landed_at") >= t)


def insert_if_absent(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Append to a stored customer dimension only the customers it lacks.

    The stored table is the dimension of lines landed before ``cutoff``; the
    batch is the lines landed from ``cutoff`` on. Returns the appended rows.
    """
    stored, batch = _split(spark, source_dir, cutoff)
    wh = fresh_warehouse(spark)
    wh.append_absent("CUSTOMER_DIM", dim_customer(accepted_lines(stored)), count=False)
    return wh.append_absent("CUSTOMER_DIM", dim_customer(accepted_lines(batch)), keep=True).rows


def merge_new_lines(wh: Warehouse, classified: DataFrame) -> DataFrame:
    """Insert-if-absent newly landed lines into a loaded warehouse; return the fact rows appended."""
    return wh.load(classified, keep=(S.FACT_TABLE,), count=False)[S.FACT_TABLE].rows


def incremental_warehouse_merge(spark: SparkSession, source_dir: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge lines landed from ``cutoff`` on into the warehouse of the earlier lines."""
    stored, batch = _split(spark, source_dir, cutoff)
    wh = fresh_warehouse(spark)
    wh.load(stored, count=False)
    return merge_new_lines(wh, batch)


def retry_no_master(wh: Warehouse, master: DataFrame, max_year: int = S.DEFAULT_MAX_YEAR) -> DataFrame:
    """Retry quarantined 'no_master' lines against ``master`` (one row per product).

    Lines that now match and have a readable price load by insert-if-absent
    and leave the quarantine; the rest keep their row with the reason found
    now. Returns the fact rows appended. The quarantine is copied without a
    shuffle, and only if some line's reason has changed.
    """
    quarantine = wh.read(S.QUARANTINE_TABLE)
    waiting = F.col("reject_reason") == "no_master"
    retried = classify_lines(quarantine.where(waiting).drop("reject_reason"), master, max_year)
    retried = retried.checkpoint(eager=True)
    appended = wh.load(retried, keep=(S.FACT_TABLE,), quarantine=False, count=False)[S.FACT_TABLE].rows
    if not retried.where(~waiting | F.col("reject_reason").isNull()).isEmpty():
        still_rejected = retried.where(F.col("reject_reason").isNotNull()).select(*quarantine.columns)
        wh.replace(S.QUARANTINE_TABLE, quarantine.where(~waiting).unionByName(still_rejected))
    return appended


def reprocess_no_master_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch load, then retry 'no_master' rejects once master changes have arrived."""
    wh = loaded_warehouse(spark, source_dir)
    return retry_no_master(wh, inputs.effective(spark, source_dir))


# The tables that the report views read, by their place in the SQL.
VIEW_TABLES = {"fact": S.FACT_TABLE, "time": "TIME_DIM", "store": "STORE_DIM", "customer": "CUSTOMER_DIM"}


def register_report_views(wh: Warehouse) -> list[str]:
    """Register the three report views over ``wh``; they recompute on every read."""
    paths = {name: f"parquet.`{wh.path(table)}`" for name, table in VIEW_TABLES.items()}
    for name, sql in REPORT_VIEWS_SQL.items():
        wh.spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql.format(**paths)}")
    return list(REPORT_VIEWS_SQL)


def create_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the report views over a batch-loaded warehouse; report their row counts."""
    names = register_report_views(inputs.stored_warehouse(spark, source_dir))
    counts = [spark.table(n).groupBy().count().select(F.lit(n).alias("view_name"),
                                                      F.col("count").alias("row_count"))
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_store_snapshot(wh: Warehouse) -> DataFrame:
    """Full refresh of STOREANALYSIS_TABLE from the fact; return it read back by product."""
    rows = reports.store_product_sales(wh.star()).withColumn(
        "STORE_TOTAL", F.col("STORE_TOTAL").cast("decimal(18,2)"))
    wh.replace(S.SNAPSHOT_TABLE, rows)
    return wh.read(S.SNAPSHOT_TABLE).orderBy("PROD_ID")


def store_product_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialise store and product sales after a batch load and read it back."""
    return refresh_store_snapshot(inputs.stored_warehouse(spark, source_dir))


def create_star_schema(spark: SparkSession, source_dir: str, database: str = "sales_dw") -> DataFrame:
    """Register the star of the source folder's batch load as catalog tables.

    Returns one row per table: its qualified name, declared columns, key
    and the rows it holds, counted through the catalog table.
    """
    wh = inputs.stored_warehouse(spark, source_dir)
    out = None
    for name in wh.register(database):
        table = name.split(".", 1)[1]
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wh.schema_of(table).fields)
        row = spark.table(name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.lit(columns).alias("columns"),
            F.lit(", ".join(wh.key_of(table))).alias("table_key"), F.col("count").alias("rows_stored"))
        out = row if out is None else out.unionByName(row)
    return out


def check_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the six primary and five foreign keys of a batch load."""
    return integrity_of(inputs.stored_star(spark, source_dir))


# Reference SQL (DuckDB) for the fact at the product version in force; each line looks up its latest version.
FACT_VERSIONED_MASTER_SQL = "WITH " + inputs.CLASSIFIED_LINES_CTE_SQL + """,
changed AS (
    SELECT try_cast(regexp_extract(product_id, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS product_id, master_seq, changed_at,
           CASE WHEN regexp_extract(split_part(product_price, '$', 1), '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1) <> ''
                 AND instr(product_price, '$') > 0
                THEN try_cast(trim(split_part(product_price, '$', 1)) AS DOUBLE) END AS price,
           coalesce(supplier_id, 0) AS supplier_id, coalesce(store_id, 0) AS store_id
    FROM master_changes
),
versions AS (
    SELECT product_id, master_seq, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS since, price, supplier_id, store_id FROM master_first
    UNION ALL SELECT product_id, master_seq, changed_at, price, supplier_id, store_id FROM changed WHERE product_id IS NOT NULL
),
met AS (
    SELECT d.seq, d.order_id_num, d.parsed_date, d.product_id_num, d.customer_id_num, d.quantity, v.*,
           row_number() OVER (PARTITION BY d.seq ORDER BY v.since DESC, v.master_seq DESC) AS latest
    FROM dated d JOIN versions v ON v.product_id = d.product_id_num AND v.since <= d.landed_at
    WHERE d.order_id_num IS NOT NULL AND d.customer_id_num IS NOT NULL AND d.date_well_formed
      AND d.parsed_date IS NOT NULL AND year(d.parsed_date) <= 2046
)
SELECT order_id_num AS OrderID, parsed_date AS OrderDate, product_id_num AS ProductID, master_seq AS VersionSeq,
       customer_id_num AS CustomerID, supplier_id AS SupplierID, store_id AS StoreID, CAST(trunc(quantity * price) AS BIGINT) AS Sales
FROM (SELECT *, row_number() OVER (PARTITION BY order_id_num ORDER BY seq) AS rn FROM met WHERE latest = 1 AND price IS NOT NULL)
WHERE rn = 1
"""
