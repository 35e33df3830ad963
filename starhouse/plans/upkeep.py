"""Jobs that maintain stored warehouses: compaction, comparison, withdrawal of
faulty deliveries, and reports stored in the catalog."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schema as S
from starhouse.operators import star
from starhouse.operators.lines import accepted_lines, rejected_lines
from starhouse.plans import inputs
from starhouse.plans.streaming import LINES_PER_CHUNK, stream_feed
from starhouse.plans.warehouse import REPORT_VIEWS_SQL, VIEW_TABLES, fresh_warehouse, refresh_store_snapshot
from starhouse.session import written_copy
from starhouse.warehouse import KEY_SOURCES, Warehouse, lines_to_load

TABLES = (*S.DIMENSION_TABLES, S.FACT_TABLE, S.QUARANTINE_TABLE)


# ------------------------------------------------------------ compaction
def compact_warehouse(wh: Warehouse) -> DataFrame:
    """Rewrite small files of every table into larger ones; report rows and files per table.

    Each table switches to its rewritten version once that is complete, so a
    stop leaves every table whole, and a stream can go on afterwards.
    """
    rows = [(t, *wh.compact(t)) for t in TABLES]
    return wh.spark.createDataFrame([(t, wh.count(t), before, after) for t, before, after in rows],
                                    "table_name string, rows_stored long, files_before long, files_after long")


def warehouse_compaction(spark: SparkSession, source_dir: str, chunks: int = 4) -> DataFrame:
    """Compact the warehouse that a stream of the feed leaves after ``chunks`` chunks or more."""
    lines = inputs.feed(spark, source_dir).select("seq").distinct().count()
    return compact_warehouse(stream_feed(spark, source_dir, min(LINES_PER_CHUNK, max(1, math.ceil(lines / chunks)))))


# ------------------------------------------------------------ comparison
def table_difference(first: DataFrame, second: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: keys only in ``first``, only in ``second``, in both with other values, and in both alike.

    Rows are hash-aggregated by content and then by key, so NULL equals NULL
    and no join is needed. Both tables hold each key once.
    """
    both = first.withColumn("_side", F.lit(1)).unionByName(second.withColumn("_side", F.lit(2)))
    contents = both.groupBy(*first.columns).agg(F.bit_or("_side").alias("_side"))
    per_key = contents.groupBy(*keys).agg(F.bit_or("_side").alias("_side"), F.count(F.lit(1)).alias("_contents"))
    in_both = F.col("_side") == 3
    return per_key.agg(
        F.count_if(F.col("_side") == 1).alias("only_first"), F.count_if(F.col("_side") == 2).alias("only_second"),
        F.count_if(in_both & (F.col("_contents") > 1)).alias("changed"),
        F.count_if(in_both & (F.col("_contents") == 1)).alias("same"))


def compare_warehouses(first: Warehouse, second: Warehouse) -> DataFrame:
    """``table_difference`` of every table of two warehouses."""
    return reduce(DataFrame.unionByName, [
        table_difference(first.read(t), second.read(t), first.key_of(t)).select(F.lit(t).alias("table_name"), "*")
        for t in TABLES])


def warehouse_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the batch load with a stream in which each line met the master data in force when it landed."""
    return compare_warehouses(inputs.stored_warehouse(spark, source_dir), stream_feed(spark, source_dir, live_master=True))


# ------------------------------------------------------------ withdrawal
def withdraw_lines(wh: Warehouse, classified: DataFrame, withdrawn: Column) -> DataFrame:
    """Take the lines for which ``withdrawn`` holds out of ``wh``; report the changes per table.

    ``classified`` holds all lines the warehouse was loaded from. Only keys
    that a withdrawn line carries are compared with what the lines that remain
    give for them; a table in which none of them changes is not written again.
    The fact is replaced before the dimensions, and what it then refers to is
    stored already, so no fact row is ever without its members. Withdrawing
    the same lines again changes nothing.
    """
    with written_copy(lines_to_load(_marked(classified, withdrawn), "_withdrawn")) as lines:
        return _withdraw_marked(wh, lines)


def _marked(classified: DataFrame, withdrawn: Column) -> DataFrame:
    return classified.withColumn("_withdrawn", F.coalesce(withdrawn, F.lit(False)))


def _withdraw_marked(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """``withdraw_lines`` for written lines that ``_withdrawn`` marks.

    Tables are derived from the remaining lines before their touched keys are
    picked: an aggregation sends one row per key and task, a join every line.
    """
    gone, rest = lines.where("_withdrawn"), lines.where("not _withdrawn")
    sold = star.sold_master_rows(accepted_lines(rest)).persist()
    tables = star.build_star(rest, sold)
    report = []
    try:
        for table in (S.FACT_TABLE, *S.DIMENSION_TABLES, S.QUARANTINE_TABLE):
            keys, before = wh.key_of(table), wh.read(table)
            if table == S.QUARANTINE_TABLE:
                # NULL fields of a struct compare equal.
                touched, derived, key = rejected_lines(gone).select(F.struct(*keys).alias("_key")), star.quarantine_rows(rest), F.struct(*keys)
            else:
                touched, derived, key = accepted_lines(gone).select(F.col(KEY_SOURCES[table]).alias("_key")), tables.table(table), F.col(keys[0])
            touched = touched.distinct().persist()
            stored = before.withColumn("_key", key)
            remaining = derived.select(*before.columns).withColumn("_key", key).join(touched, "_key", "left_semi").drop("_key").persist()
            change = table_difference(stored.join(touched, "_key", "left_semi").drop("_key"), remaining, keys).first()
            if change.only_first or change.only_second or change.changed:
                untouched = stored.join(touched, "_key", "left_anti").drop("_key")
                wh.replace(table, untouched.unionByName(remaining).sortWithinPartitions(*keys))
            remaining.unpersist()
            touched.unpersist()
            report.append((table, change.only_first, change.changed, wh.count(table)))
    finally:
        sold.unpersist()
    return wh.spark.createDataFrame(report, "table_name string, rows_removed long, rows_changed long, rows_stored long")


def withdraw_landed_lines(spark: SparkSession, source_dir: str,
                          from_at: dt.datetime = dt.datetime(2019, 11, 1, tzinfo=dt.timezone.utc),
                          to_at: dt.datetime = dt.datetime(2019, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Batch load, then withdraw every line landed from ``from_at`` until before ``to_at``."""
    wh, landed = fresh_warehouse(spark), F.col("landed_at")
    marked = _marked(inputs.classified(spark, source_dir), (landed >= F.lit(from_at)) & (landed < F.lit(to_at)))
    with written_copy(lines_to_load(marked, "_withdrawn")) as lines:
        wh.load(lines, count=False, written=True)
        return _withdraw_marked(wh, lines)


# ------------------------------------------------------------ stored reports
def store_reports(wh: Warehouse, database: str = "sales_dw") -> DataFrame:
    """Store the report views and the store snapshot in ``database``; report their rows and sales.

    The views read the catalog's tables whenever they are queried, from any
    session, and so also follow later loads, compactions and withdrawals. The
    snapshot stays as it is until stored again.
    """
    spark = wh.spark
    wh.register(database)
    tables = {name: f"{database}.{table}" for name, table in VIEW_TABLES.items()}
    for name, sql in REPORT_VIEWS_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(**tables)}")
    refresh_store_snapshot(wh)
    wh.register_table(database, S.SNAPSHOT_TABLE)
    kinds = [*((v, "view") for v in REPORT_VIEWS_SQL), (S.SNAPSHOT_TABLE, "table")]

    def totals(name: str, kind: str) -> DataFrame:
        rows = spark.table(f"{database}.{name}")
        sales = "STORE_TOTAL" if "STORE_TOTAL" in rows.columns else "TotalSales"
        return rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(sales).cast("long"), F.lit(0)).alias("total_sales")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count", "total_sales")

    return reduce(DataFrame.unionByName, [totals(*k) for k in kinds])


def publish_reports(spark: SparkSession, source_dir: str, database: str = "sales_dw") -> DataFrame:
    """Store the reports over the batch load of ``source_dir`` in the catalog."""
    return store_reports(inputs.stored_warehouse(spark, source_dir), database)
