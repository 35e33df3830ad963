"""Classification of sales lines: ids, dates, the master join, rejects and sales.

``classify_lines`` is the core of every load. It keeps one output row per
input row (replayed copies included; order-level outputs never need them
removed because first-wins ignores exact copies) and adds the parsed ids, the
clean date, the master attributes met on the join and the first reject
reason that applies, or NULL for an accepted line.

The join to master data is a many-to-one equi-join on the product id read as
an integer. Spark broadcasts the master side when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins;
with adaptive execution on, a hot product's partition is split instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.parsing import parse_id, sales_amount, with_order_date
from starhouse.schema import DEFAULT_MAX_YEAR, LINE_COLUMNS

ACCEPTED_COLUMNS = (
    "seq", "order_id", "order_date", "product_id", "customer_id", "customer_name",
    "gender", "quantity", "supplier_id", "store_id", "price", "sales",
)


def parse_lines(feed: DataFrame, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Raw line columns plus the parsed ids, date status, clean date and quantity."""
    ids = feed.select(
        "seq", *LINE_COLUMNS, "landed_at",
        parse_id("order_id").alias("order_id_num"),
        parse_id("product_id").alias("product_id_num"),
        parse_id("customer_id").alias("customer_id_num"),
        F.coalesce(F.col("quantity_ordered"), F.lit(0)).alias("quantity"),
    )
    return with_order_date(ids, "order_date", max_year)


def _join_master(lines: DataFrame, master: DataFrame, as_of: str | None) -> DataFrame:
    cols = ["master_seq", "product_name", "price", "supplier_id", "supplier_name",
            "store_id", "store_name"]
    m = master.select(F.col("product_id").alias("_m_product_id"), *cols,
                      *(["valid_from", "valid_to"] if as_of else []))
    # Lines without a readable id match nothing; their seq spreads them over the join's partitions.
    # Master rows come grouped by product id. Spark splits the lines of a hot product only if it deals out both sides
    # for the join, which it does for the complement of the id.
    line_id = F.coalesce(lines["product_id_num"], lines["seq"])
    cond = (F.bitwise_not(line_id) == F.bitwise_not(m["_m_product_id"])) & lines["product_id_num"].isNotNull()
    if as_of:
        t = lines[as_of]
        cond = cond & (m["valid_from"].isNull() | (m["valid_from"] <= t)) \
                    & (m["valid_to"].isNull() | (t < m["valid_to"]))
    joined = lines.join(m, cond, "left")
    return joined.drop("_m_product_id", *(["valid_from", "valid_to"] if as_of else []))


def classify_lines(feed: DataFrame, master: DataFrame, max_year: int = DEFAULT_MAX_YEAR,
                   as_of: str | None = None) -> DataFrame:
    """Every feed row with its parsed values, master attributes, reason and sales.

    ``master`` has one row per product id (``master_first_per_product`` or
    ``effective_master``), or, with ``as_of`` naming a timestamp column of the
    feed, the intervals of ``master_as_of``, in which case each line meets the
    master row in force when it landed. ``reject_reason`` is NULL for accepted
    lines; ``sales`` is set only for them.
    """
    joined = _join_master(parse_lines(feed, max_year), master, as_of)
    ids_ok = (F.col("order_id_num").isNotNull() & F.col("product_id_num").isNotNull()
              & F.col("customer_id_num").isNotNull())
    reason = (
        F.when(~ids_ok, F.lit("bad_id"))
        .when(F.col("date_status") != "ok", F.col("date_status"))
        .when(F.col("master_seq").isNull(), F.lit("no_master"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
    )
    return joined.withColumn("reject_reason", reason).withColumn(
        "sales", F.when(F.col("reject_reason").isNull(),
                        sales_amount(F.col("quantity"), F.col("price"))))


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Accepted rows of ``classified``, replayed copies still included."""
    return classified.where(F.col("reject_reason").isNull())


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected rows of ``classified``, replayed copies still included."""
    return classified.where(F.col("reject_reason").isNotNull())


def accepted_transactions(classified: DataFrame) -> DataFrame:
    """One row per distinct accepted seq with clean values and the sales measure."""
    return accepted_lines(classified).select(
        "seq",
        F.col("order_id_num").alias("order_id"),
        F.col("order_date_clean").alias("order_date"),
        F.col("product_id_num").alias("product_id"),
        F.col("customer_id_num").alias("customer_id"),
        "customer_name", "gender", "quantity", "supplier_id", "store_id", "price", "sales",
    ).distinct()


def rejected_transactions(classified: DataFrame) -> DataFrame:
    """One row per distinct rejected seq with its reason and the raw columns."""
    return rejected_lines(classified).select(
        "seq", "reject_reason", *LINE_COLUMNS, "landed_at").distinct()


def enrich_transactions(feed: DataFrame, master_first: DataFrame) -> DataFrame:
    """Inner many-to-one join of distinct lines to master on the product id read."""
    lines = feed.select(
        "seq",
        parse_id("order_id").alias("order_id"),
        parse_id("product_id").alias("product_id"),
        parse_id("customer_id").alias("customer_id"),
        "order_date",
        F.coalesce(F.col("quantity_ordered"), F.lit(0)).alias("quantity"),
    ).where(F.col("product_id").isNotNull()).distinct()
    m = master_first.select(
        F.col("product_id"), "master_seq", "product_name", "price",
        "supplier_id", "supplier_name", "store_id", "store_name")
    return lines.join(m, "product_id", "inner").select(
        "seq", "order_id", "product_id", "customer_id", "order_date", "quantity",
        "master_seq", "product_name", "price", "supplier_id", "supplier_name",
        "store_id", "store_name")


def unmatched_transactions(feed: DataFrame, master_first: DataFrame) -> DataFrame:
    """Distinct lines whose product id reads as an integer but has no master row."""
    lines = feed.select(
        "seq", "product_id", parse_id("product_id").alias("product_id_num"),
    ).where(F.col("product_id_num").isNotNull()).distinct()
    keys = master_first.select(F.col("product_id").alias("product_id_num"))
    return lines.join(keys, "product_id_num", "left_anti").select(
        "seq", "product_id", "product_id_num")


def sales_measure(enriched: DataFrame) -> DataFrame:
    """Sales of each enriched line whose master price is readable."""
    return enriched.where(F.col("price").isNotNull()).select(
        "seq", "quantity", "price", sales_amount("quantity", "price").alias("Sales"))
