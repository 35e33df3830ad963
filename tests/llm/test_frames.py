"""Rows are screened against a set of keys before any join moves them."""

from pyspark.sql import functions as F

from starhouse.llm.frames import screened


def test_screen_loses_no_wanted_row_and_leaves_the_table_in_place(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    keys = spark.range(0, 3000, 60).select("id", F.xxhash64(F.concat(F.lit("text "), "id")).alias("text_hash"))
    key = [F.col("doc_id"), F.xxhash64("text")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        among, others = screened(docs, key, keys), screened(docs, key, keys, among=False)
        wanted, found, rest = ({r[0] for r in df.collect()} for df in (keys, among.select("doc_id"), others.select("doc_id")))
        plan = among._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert wanted <= found and len(found) < len(wanted) + 10
    assert not found & rest and len(found) + len(rest) == 3000
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_screen_without_keys_finds_nothing(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"))
    keys = docs.where("doc_id < 0")
    assert screened(docs, [F.col("doc_id")], keys).count() == 0
    assert screened(docs, [F.col("doc_id")], keys, among=False).count() == 10
