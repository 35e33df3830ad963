"""Declared schemas of the source tables and of the warehouse star."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- sources

TXN_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

PRODUCT_MASTER = T.StructType(
    [
        T.StructField("master_seq", T.LongType(), False),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
    ]
)

MASTER_CHANGES = T.StructType(
    list(PRODUCT_MASTER.fields) + [T.StructField("changed_at", T.TimestampType(), False)]
)

# The seven columns that identify a sales line's content; a redelivered line
# repeats all of them under a new seq.
LINE_COLUMNS = (
    "order_id",
    "order_date",
    "product_id",
    "customer_id",
    "customer_name",
    "gender",
    "quantity_ordered",
)

# ---------------------------------------------------------------- warehouse

PRODUCT_DIM = T.StructType(
    [
        T.StructField("ProductID", T.LongType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("ProductPrice", T.DecimalType(10, 2)),
    ]
)

SUPPLIER_DIM = T.StructType(
    [
        T.StructField("SupplierID", T.LongType()),
        T.StructField("SupplierName", T.StringType()),
    ]
)

CUSTOMER_DIM = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("Gender", T.StringType()),
    ]
)

STORE_DIM = T.StructType(
    [
        T.StructField("StoreID", T.LongType()),
        T.StructField("StoreName", T.StringType()),
    ]
)

TIME_DIM = T.StructType(
    [
        T.StructField("Date_", T.DateType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Quarter", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
    ]
)

TRANSACTIONS_FACT = T.StructType(
    [
        T.StructField("OrderID", T.LongType()),
        T.StructField("OrderDate", T.DateType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("SupplierID", T.LongType()),
        T.StructField("StoreID", T.LongType()),
        T.StructField("Sales", T.LongType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

STOREANALYSIS_TABLE = T.StructType(
    [
        T.StructField("STORE_ID", T.LongType()),
        T.StructField("PROD_ID", T.LongType()),
        T.StructField("STORE_TOTAL", T.DecimalType(18, 2)),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("stored_lines", T.LongType()),
        T.StructField("accepted_lines", T.LongType()),
        T.StructField("rejected_lines", T.LongType()),
        T.StructField("min_seq", T.LongType()),
        T.StructField("max_seq", T.LongType()),
    ]
)

# Stored rows of every table after a streamed chunk.
CHUNK_SIZES = T.StructType(
    [T.StructField("load_id", T.StringType())]
    + [T.StructField(f"{c}_rows", T.LongType())
       for c in ("product", "supplier", "customer", "store", "time", "fact", "quarantine")]
)

# Monthly sales of the fact rows that one load appended; totals are sums over the loads.
SALES_SUMMARY = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("StoreID", T.LongType()),
        T.StructField("SupplierID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("Orders", T.LongType()),
        T.StructField("TotalSales", T.LongType()),
    ]
)

# Table name -> (schema, key columns). Dimensions come before the fact so
# that a load writes every member before any fact row that refers to it.
STAR_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "PRODUCT_DIM": (PRODUCT_DIM, ("ProductID",)),
    "SUPPLIER_DIM": (SUPPLIER_DIM, ("SupplierID",)),
    "CUSTOMER_DIM": (CUSTOMER_DIM, ("CustomerID",)),
    "STORE_DIM": (STORE_DIM, ("StoreID",)),
    "TIME_DIM": (TIME_DIM, ("Date_",)),
    "Transactions_Fact": (TRANSACTIONS_FACT, ("OrderID",)),
}

DIMENSION_TABLES = ("PRODUCT_DIM", "SUPPLIER_DIM", "CUSTOMER_DIM", "STORE_DIM", "TIME_DIM")
FACT_TABLE = "Transactions_Fact"
QUARANTINE_TABLE = "QUARANTINE"
SNAPSHOT_TABLE = "STOREANALYSIS_TABLE"
LOAD_LOG_TABLE = "LOAD_LOG"
CHUNK_SIZES_TABLE = "CHUNK_SIZES"
SUMMARY_TABLE = "SALES_SUMMARY"

# Reject reasons in the order they are tested; the first that applies wins.
REJECT_REASONS = (
    "bad_id",
    "bad_date_format",
    "bad_calendar_date",
    "year_out_of_range",
    "no_master",
    "bad_price",
)

DEFAULT_MAX_YEAR = 2046
