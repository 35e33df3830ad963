"""Reading the sources from a database over JDBC.

The same declared schemas as the file readers apply: the database columns
are read under the declared Spark types (``customSchema``) and the result is
checked against the declared names and types. Reads are split into
``num_partitions`` ranges of a numeric column (``seq`` for the feed,
``master_seq`` for master data), so each executor pulls one slice, and a
high-water mark becomes a pushed-down ``WHERE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse import schema as S
from starhouse.sources.readers import check_schema


def _custom_schema(declared: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields)


def read_jdbc(spark: SparkSession, url: str, table: str, declared: T.StructType, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``num_partitions`` slices of ``partition_column``."""
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("customSchema", _custom_schema(declared))
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load().select(*declared.fieldNames())
    check_schema(df.schema, declared, f"{url} {table}")
    return df


def read_jdbc_transactions(spark: SparkSession, url: str, table: str, lower_seq: int, upper_seq: int,
                           num_partitions: int, high_water: int | None = None,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Sales lines from a database, optionally only those above a high-water seq."""
    df = read_jdbc(spark, url, table, S.TXN_FEED, "seq", lower_seq, upper_seq, num_partitions, properties)
    return df if high_water is None else df.where(F.col("seq") > F.lit(high_water))


def read_jdbc_master(spark: SparkSession, url: str, table: str, lower_seq: int, upper_seq: int,
                     num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Product master rows from a database."""
    return read_jdbc(spark, url, table, S.PRODUCT_MASTER, "master_seq", lower_seq, upper_seq,
                     num_partitions, properties)
