"""Key constraints of the warehouse, checked as Spark jobs.

Parquet tables carry no primary or foreign keys, so the loader enforces
them and this check verifies them: one aggregation per primary key and one
anti-join per foreign key, each giving a single violation count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.star import Star

PRIMARY_KEYS = (
    ("pk_product_dim", "product", "ProductID"),
    ("pk_supplier_dim", "supplier", "SupplierID"),
    ("pk_customer_dim", "customer", "CustomerID"),
    ("pk_store_dim", "store", "StoreID"),
    ("pk_time_dim", "time", "Date_"),
    ("pk_transactions_fact", "fact", "OrderID"),
)

FOREIGN_KEYS = (
    ("fk_fact_product", "ProductID", "product", "ProductID"),
    ("fk_fact_customer", "CustomerID", "customer", "CustomerID"),
    ("fk_fact_time", "OrderDate", "time", "Date_"),
    ("fk_fact_store", "StoreID", "store", "StoreID"),
    ("fk_fact_supplier", "SupplierID", "supplier", "SupplierID"),
)


def _named(name: str, count: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(count, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations")


def primary_key_violations(name: str, table: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return _named(name, F.sum(bad), per_key)


def foreign_key_violations(name: str, fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose value has no member in the dimension."""
    members = dim.select(F.col(key).alias("_member")).distinct()
    orphans = fact.select(column).join(members, fact[column] == members["_member"], "left_anti")
    return _named(name, F.count(F.lit(1)), orphans)


def check_integrity(star: Star) -> DataFrame:
    """One row per constraint with its number of violations; all zero when sound."""
    parts = [primary_key_violations(n, getattr(star, t), k) for n, t, k in PRIMARY_KEYS]
    parts += [foreign_key_violations(n, star.fact, c, getattr(star, t), k) for n, c, t, k in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)
