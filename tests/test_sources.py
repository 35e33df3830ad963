"""Declared-schema readers fail on a stored schema that differs."""

import pytest
from pyspark.sql import functions as F

from starhouse.sources.readers import SchemaMismatchError, scan_master, scan_transactions
from tests.compare import data_dir
from tests.fixture_tables import feed_df, master_df


def test_reads_declared_schema(spark):
    df = scan_transactions(spark, data_dir("sf0.001") + "/txn_feed.parquet")
    assert df.columns == ["seq", "order_id", "order_date", "product_id", "customer_id", "customer_name",
                          "gender", "quantity_ordered", "landed_at"]


def test_renamed_column_fails(spark, tmp_dir):
    feed_df(spark).withColumnRenamed("order_date", "orderdate").write.parquet(tmp_dir + "/feed")
    with pytest.raises(SchemaMismatchError):
        scan_transactions(spark, tmp_dir + "/feed")


def test_retyped_column_fails(spark, tmp_dir):
    master = master_df(spark)
    master.withColumn("supplier_id", master["supplier_id"].cast("string")).write.parquet(tmp_dir + "/master")
    with pytest.raises(SchemaMismatchError):
        scan_master(spark, tmp_dir + "/master")


def test_rename_in_the_last_file_fails(spark, tmp_dir):
    feed_df(spark).coalesce(1).write.parquet(tmp_dir + "/feed")
    feed_df(spark).withColumnRenamed("customer_name", "name").coalesce(1).write.mode("append").parquet(tmp_dir + "/feed")
    with pytest.raises(SchemaMismatchError):
        scan_transactions(spark, tmp_dir + "/feed")


def test_other_type_in_the_last_file_fails(spark, tmp_dir):
    feed_df(spark).coalesce(1).write.parquet(tmp_dir + "/feed")
    feed_df(spark).withColumn("landed_at", F.col("landed_at").cast("string")).coalesce(1).write.mode("append").parquet(tmp_dir + "/feed")
    with pytest.raises(SchemaMismatchError):
        scan_transactions(spark, tmp_dir + "/feed")


def test_several_files_on_a_store_whose_footers_cannot_be_read_fail(spark, tmp_dir):
    # Spark reads this store, PyArrow has no client for it.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.unchecked.link./in", f"file://{tmp_dir}")
    feed_df(spark).coalesce(1).write.parquet(tmp_dir + "/feed")
    assert scan_transactions(spark, "viewfs://unchecked/in/feed").count() == feed_df(spark).count()
    feed_df(spark).drop("gender").coalesce(1).write.mode("append").parquet(tmp_dir + "/feed")
    with pytest.raises(SchemaMismatchError, match="viewfs"):
        scan_transactions(spark, "viewfs://unchecked/in/feed")
