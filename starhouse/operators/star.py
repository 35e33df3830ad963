"""The star schema derived from classified lines: five dimensions, the fact
and the quarantine of rejected lines.

Every table is a first-wins aggregation over accepted (or rejected) lines,
so replayed copies and redeliveries never add rows, and each aggregation is
pre-combined on the map side before its shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.first import first_by, first_variant
from starhouse.operators.lines import accepted_lines, rejected_lines
from starhouse.schema import LINE_COLUMNS, REJECT_REASONS


@dataclass(frozen=True)
class Star:
    """The warehouse tables as DataFrames, stored or derived."""

    fact: DataFrame
    product: DataFrame
    supplier: DataFrame
    customer: DataFrame
    store: DataFrame
    time: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            "Transactions_Fact": self.fact,
            "PRODUCT_DIM": self.product,
            "SUPPLIER_DIM": self.supplier,
            "CUSTOMER_DIM": self.customer,
            "STORE_DIM": self.store,
            "TIME_DIM": self.time,
        }[name]


def fact_transactions(accepted: DataFrame, version: bool = False) -> DataFrame:
    """Order-grain fact: per order id, the accepted line with the lowest seq.

    With ``version``, ``VersionSeq`` names the master row that line met.
    """
    first = first_by(accepted, ["order_id_num"], "seq",
                     ["order_date_clean", "product_id_num", "customer_id_num",
                      "supplier_id", "store_id", "sales", *(["master_seq"] if version else [])])
    return first.select(
        F.col("order_id_num").alias("OrderID"),
        F.col("order_date_clean").alias("OrderDate"),
        F.col("product_id_num").alias("ProductID"),
        *([F.col("master_seq").alias("VersionSeq")] if version else []),
        F.col("customer_id_num").alias("CustomerID"),
        F.col("supplier_id").alias("SupplierID"),
        F.col("store_id").alias("StoreID"),
        F.col("sales").alias("Sales"),
    )


def dim_product(accepted: DataFrame) -> DataFrame:
    """One row per sold product: name and price met by its lowest-seq line."""
    first = first_variant(accepted, ["product_id_num"], "seq", ["product_name", "price"])
    return first.select(
        F.col("product_id_num").alias("ProductID"),
        F.col("product_name").alias("ProductName"),
        F.col("price").try_cast("decimal(10,2)").alias("ProductPrice"),
    )


def dim_supplier(accepted: DataFrame) -> DataFrame:
    """One row per supplier id of accepted lines; the first name met wins."""
    first = first_variant(accepted, ["supplier_id"], "seq", ["supplier_name"])
    return first.select(F.col("supplier_id").alias("SupplierID"),
                        F.col("supplier_name").alias("SupplierName"))


def dim_customer(accepted: DataFrame) -> DataFrame:
    """One row per customer id: name and gender exactly as on its first line."""
    first = first_variant(accepted, ["customer_id_num"], "seq", ["customer_name", "gender"])
    return first.select(F.col("customer_id_num").alias("CustomerID"),
                        F.col("customer_name").alias("CustomerName"),
                        F.col("gender").alias("Gender"))


def dim_store(accepted: DataFrame) -> DataFrame:
    """One row per store id of accepted lines; the first name met wins."""
    first = first_variant(accepted, ["store_id"], "seq", ["store_name"])
    return first.select(F.col("store_id").alias("StoreID"),
                        F.col("store_name").alias("StoreName"))


def dim_time(accepted: DataFrame) -> DataFrame:
    """One row per observed clean order date with its calendar parts."""
    dates = accepted.select(F.col("order_date_clean").alias("Date_")).distinct()
    return dates.select(
        "Date_",
        F.dayofmonth("Date_").alias("Day"),
        F.month("Date_").alias("Month"),
        F.quarter("Date_").alias("Quarter"),
        F.year("Date_").alias("Year"),
    )


def sold_master_rows(accepted: DataFrame) -> DataFrame:
    """The master values that accepted lines met, each with its lowest seq.

    One hash aggregation that yields at most as many rows as master data has;
    the product, supplier and store dimensions all follow from it.
    """
    return accepted.groupBy("product_id_num", "product_name", "price", "supplier_id", "supplier_name",
                            "store_id", "store_name").agg(F.min("seq").alias("seq"))


def build_star(classified: DataFrame, sold: DataFrame | None = None) -> Star:
    """All six warehouse tables of a load of ``classified`` lines.

    ``sold`` may hold their ``sold_master_rows``, so that three dimensions
    need no pass over the lines.
    """
    acc = accepted_lines(classified)
    sold = acc if sold is None else sold
    return Star(
        fact=fact_transactions(acc),
        product=dim_product(sold),
        supplier=dim_supplier(sold),
        customer=dim_customer(acc),
        store=dim_store(sold),
        time=dim_time(acc),
    )


def line_key(df: DataFrame, prefix: str = "") -> F.Column:
    """The seven source columns as one struct; NULL fields compare equal."""
    return F.struct(*[df[prefix + c].alias(c) for c in LINE_COLUMNS])


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """One row per distinct rejected line content: its lowest seq and reason.

    The reason travels through the aggregation as its position in
    ``REJECT_REASONS``, so every aggregation buffer is fixed-width and Spark
    can use its hash aggregate.
    """
    reasons = F.array(*[F.lit(r) for r in REJECT_REASONS])
    coded = rejected_lines(classified).withColumn(
        "_reason_code", F.array_position(reasons, F.col("reject_reason")))
    first = first_by(coded, list(LINE_COLUMNS), "seq", ["seq", "landed_at", "_reason_code"])
    return first.select("seq", *LINE_COLUMNS, "landed_at",
                        F.element_at(reasons, F.col("_reason_code").cast("int")).alias("reject_reason"))


def fact_line_grain(classified: DataFrame, landed: bool = False) -> DataFrame:
    """Line-grain fact: one row per distinct accepted line content, lowest seq.

    With ``landed``, ``landed_at`` tells when that line landed.
    """
    first = first_by(accepted_lines(classified), list(LINE_COLUMNS), "seq",
                     ["seq", "order_id_num", "order_date_clean", "product_id_num",
                      "customer_id_num", "supplier_id", "store_id", "sales", *(["landed_at"] if landed else [])])
    return first.select(
        F.col("seq").alias("LineSeq"),
        F.col("order_id_num").alias("OrderID"),
        F.col("order_date_clean").alias("OrderDate"),
        F.col("product_id_num").alias("ProductID"),
        F.col("customer_id_num").alias("CustomerID"),
        F.col("supplier_id").alias("SupplierID"),
        F.col("store_id").alias("StoreID"),
        F.col("sales").alias("Sales"),
        *(["landed_at"] if landed else []),
    )


def lost_order_lines(classified: DataFrame) -> DataFrame:
    """Accepted lines the order-grain fact drops, as redeliveries or later lines.

    Lines are compared by a 64-bit hash of their source columns, so the chosen
    line per order comes from a hash aggregation of numbers. Both sides of the
    join read the same exchange of distinct lines, and adaptive execution
    splits the join if one order is very large.
    """
    line = F.xxhash64(*LINE_COLUMNS, *[F.col(c).isNull() for c in LINE_COLUMNS])
    acc = accepted_lines(classified).where("seq IS NOT NULL AND order_id_num IS NOT NULL").select(
        "seq", "order_id_num", "product_id_num", "sales", line.alias("_line")).distinct()
    chosen = acc.groupBy("order_id_num").agg(
        F.min("seq").alias("_chosen_seq"), F.min_by("_line", "seq").alias("_chosen_line"))
    lost = acc.join(chosen, "order_id_num").where(F.col("seq") != F.col("_chosen_seq"))
    return lost.select(
        "seq",
        F.col("order_id_num").alias("OrderID"),
        F.col("product_id_num").alias("ProductID"),
        F.when(F.col("_line") == F.col("_chosen_line"), F.lit("redelivery"))
        .otherwise(F.lit("later_line")).alias("kind"),
        F.col("sales").alias("lost_sales"),
    )
