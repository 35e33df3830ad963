"""Supplier identity repair: re-keying ids that carry several names, and
grouping ids linked through shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.components import connected_components
from starhouse.operators.lines import accepted_lines
from starhouse.operators.numbering import number_rows


def _pairs(master_first: DataFrame) -> DataFrame:
    return master_first.select("supplier_id", "supplier_name").distinct()


def rekey_suppliers(master_first: DataFrame) -> DataFrame:
    """A new supplier id for every extra name an id carries.

    Per supplier id, the name on its lowest-master_seq row keeps the id.
    Every other (id, name) pair gets the largest id in use plus k, k = 1, 2,
    ... in ascending (id, name) order with NULL names first; numbering is
    distributed (see ``number_rows``).
    """
    pairs = _pairs(master_first)
    keepers = master_first.groupBy("supplier_id").agg(
        F.min_by("supplier_name", "master_seq").alias("_keeper"))
    marked = pairs.join(keepers, "supplier_id").withColumn(
        "_keeps", F.col("supplier_name").eqNullSafe(F.col("_keeper")))
    # The largest id in use: one scalar, computed by an aggregation.
    top = pairs.agg(F.max("supplier_id")).first()[0] or 0
    extra = number_rows(marked.where(~F.col("_keeps")).select("supplier_id", "supplier_name"),
                        [F.col("supplier_id").asc(), F.col("supplier_name").asc_nulls_first()], "_k")
    moved = extra.select("supplier_id", "supplier_name",
                         (F.lit(top) + F.col("_k")).alias("new_supplier_id"))
    kept = marked.where(F.col("_keeps")).select(
        "supplier_id", "supplier_name", F.col("supplier_id").alias("new_supplier_id"))
    return kept.unionByName(moved)


def _with_new_id(df: DataFrame, id_col: str, name_col: str, rekey: DataFrame) -> DataFrame:
    """Join each row to its pair's new id; names compare NULL-safe."""
    r = rekey.select(F.struct(F.col("supplier_id"), F.col("supplier_name")).alias("_pair"),
                     "new_supplier_id")
    pair = F.struct(F.col(id_col).alias("supplier_id"), F.col(name_col).alias("supplier_name"))
    return df.join(r, pair == r["_pair"], "left").drop("_pair")


def fact_rekeyed_suppliers(fact: DataFrame, master_first: DataFrame, rekey: DataFrame) -> DataFrame:
    """The fact with each SupplierID replaced by its (id, product's supplier name) pair's new id."""
    names = master_first.select(F.col("product_id").alias("ProductID"),
                                F.col("supplier_name").alias("_supplier_name"))
    joined = _with_new_id(fact.join(names, "ProductID", "left"), "SupplierID", "_supplier_name", rekey)
    return joined.select("OrderID", "OrderDate", "ProductID", "CustomerID",
                         F.coalesce("new_supplier_id", "SupplierID").alias("SupplierID"),
                         "StoreID", "Sales")


def dim_supplier_rekeyed(classified: DataFrame, rekey: DataFrame) -> DataFrame:
    """Supplier dimension under the repaired ids: one name per id."""
    pairs = accepted_lines(classified).select("supplier_id", "supplier_name").distinct()
    return _with_new_id(pairs, "supplier_id", "supplier_name", rekey).select(
        F.coalesce("new_supplier_id", "supplier_id").alias("SupplierID"),
        F.col("supplier_name").alias("SupplierName")).distinct()


def supplier_identity_groups(master_first: DataFrame) -> DataFrame:
    """Groups of supplier ids linked through shared names, directly or over any chain.

    Each id is linked to the least id that shares a name with it; the connected
    components of these links are the groups.
    """
    named = master_first.where(F.col("supplier_name").isNotNull()).select("supplier_id", "supplier_name").distinct()
    least = named.groupBy("supplier_name").agg(F.min("supplier_id").alias("least_id"))
    linked = connected_components(named.join(least, "supplier_name").select("supplier_id", "least_id")).select(
        F.col("node").alias("supplier_id"), "component")
    groups = master_first.select("supplier_id").distinct().join(linked, "supplier_id", "left").select(
        "supplier_id", F.coalesce("component", "supplier_id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("supplier_id").alias("SupplierID"), "group_id", "group_size")
