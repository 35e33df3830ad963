"""Cleansing of the source tables and the master lookups built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.parsing import parse_id, parse_price, with_order_date
from starhouse.operators.first import first_by
from starhouse.schema import DEFAULT_MAX_YEAR

MASTER_VALUES = (
    "master_seq",
    "product_name",
    "product_price",
    "price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
)


def clean_master_prices(master: DataFrame) -> DataFrame:
    """Each master row's price text read as a number, NULL when unreadable."""
    price = parse_price("product_price")
    return master.select(
        "master_seq", "product_id", "product_price",
        price.alias("price"), price.isNotNull().alias("price_ok"),
    )


def clean_order_dates(feed: DataFrame, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """One row per distinct seq: the clean order date and why it is unusable."""
    dated = with_order_date(feed.select("seq", "order_date").distinct(), "order_date", max_year)
    return dated.select("seq", "order_date", "order_date_clean", "date_status")


def cast_transaction_keys(feed: DataFrame) -> DataFrame:
    """One row per distinct seq: the three ids read as integers and the quantity."""
    out = feed.select(
        "seq",
        parse_id("order_id").alias("order_id_num"),
        parse_id("product_id").alias("product_id_num"),
        parse_id("customer_id").alias("customer_id_num"),
        F.coalesce(F.col("quantity_ordered"), F.lit(0)).alias("quantity"),
    ).distinct()
    ids_ok = (F.col("order_id_num").isNotNull() & F.col("product_id_num").isNotNull()
              & F.col("customer_id_num").isNotNull())
    return out.select("seq", "order_id_num", "product_id_num", "customer_id_num",
                      ids_ok.alias("ids_ok"), "quantity")


def master_rows(master: DataFrame) -> DataFrame:
    """Master rows with the product id read, price parsed and NULL ids as 0."""
    return master.select(
        parse_id("product_id").alias("product_id"),
        "master_seq", "product_name", "product_price",
        parse_price("product_price").alias("price"),
        F.coalesce(F.col("supplier_id"), F.lit(0)).alias("supplier_id"),
        "supplier_name",
        F.coalesce(F.col("store_id"), F.lit(0)).alias("store_id"),
        "store_name",
        *([F.col("changed_at")] if "changed_at" in master.columns else []),
    ).where(F.col("product_id").isNotNull())


def master_first_per_product(master: DataFrame) -> DataFrame:
    """One master row per product id read: the row with the lowest master_seq."""
    return first_by(master_rows(master), ["product_id"], "master_seq", list(MASTER_VALUES))


def _with_listing(master: DataFrame, changes: DataFrame) -> DataFrame:
    base = master.select(*master.columns, F.lit(None).cast("timestamp").alias("changed_at"))
    return base.unionByName(changes.select(*base.columns))


def effective_master(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Master data after all changes: the lowest master_seq per product id over both tables.

    ``listed_at`` is NULL for a product first listed in the initial master,
    else the insert time of the change that listed it.
    """
    rows = master_rows(_with_listing(master, changes))
    out = first_by(rows, ["product_id"], "master_seq", [*MASTER_VALUES, "changed_at"])
    return out.withColumnRenamed("changed_at", "listed_at")


def master_as_of(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Master rows with the landing-time interval in which each one is in force.

    At instant t a product's master row is the one with the lowest master_seq
    among its initial rows and the changes inserted at or before t. Per
    product, a row takes over when it is lower than every row visible before
    it; it holds from its insert time (``valid_from``, NULL for initial rows)
    until the next such row (``valid_to``, NULL when none). The per-product
    window runs over master rows only, never over sales lines.
    """
    rows = master_rows(_with_listing(master, changes))
    ordered = Window.partitionBy("product_id").orderBy(
        F.col("changed_at").asc_nulls_first(), F.col("master_seq"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    winners = rows.withColumn("_prior_min", F.min("master_seq").over(earlier)).where(
        F.col("_prior_min").isNull() | (F.col("master_seq") < F.col("_prior_min")))
    by_start = Window.partitionBy("product_id").orderBy(
        F.col("changed_at").asc_nulls_first(), F.col("master_seq"))
    return winners.select(
        "product_id", *MASTER_VALUES,
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(by_start).alias("valid_to"),
    )


def master_versions(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of a product with the landing times for which it is in force.

    The first master row holds until the first change of its product
    (``valid_from`` is NULL), each change until the next; the last one has no
    ``valid_to``. Of changes made at the same time the highest ``master_seq``
    holds, the others for no time at all.
    """
    first = master_first_per_product(master).withColumn("changed_at", F.lit(None).cast("timestamp"))
    rows = first.unionByName(master_rows(changes).select(*first.columns))
    following = Window.partitionBy("product_id").orderBy(F.col("changed_at").asc_nulls_first(), F.col("master_seq"))
    return rows.select("product_id", *MASTER_VALUES, F.col("changed_at").alias("valid_from"),
                       F.lead("changed_at").over(following).alias("valid_to"))
