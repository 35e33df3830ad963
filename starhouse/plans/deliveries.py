"""Jobs that control what reaches readers: judged deliveries, and a fact published by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse import schema as S
from starhouse.operators.first import first_by
from starhouse.operators.lines import accepted_lines
from starhouse.plans import inputs
from starhouse.plans.inputs import CLASSIFIED_LINES_CTE_SQL, STAR_CTE_SQL
from starhouse.plans.warehouse import DEFAULT_CUTOFF, fresh_warehouse
from starhouse.session import new_work_dir, path_exists, written_copy
from starhouse.warehouse import Warehouse


# ------------------------------------------------------------ judged deliveries
def load_deliveries(wh: Warehouse, classified: DataFrame, max_rejected: float = 0.2) -> DataFrame:
    """Load the deliveries of ``classified``, one per UTC day of landing, but for those with too many unloadable lines.

    All deliveries are judged before any is stored. One whose share of rejected
    lines is above ``max_rejected`` is held: its lines go unchanged to
    ``HELD_LINES`` in the warehouse folder, by day, and to no other table. The
    rest load in one pass; first-wins by ``seq`` gives what loading day after
    day would, as ``seq`` rises with the time of landing. Held days are replaced
    when they are judged again, so repeating a run changes nothing.
    """
    with written_copy(classified.withColumn("landing_day", F.to_date("landed_at"))) as lines:
        return _load_judged(wh, lines, max_rejected)


def _load_judged(wh: Warehouse, classified: DataFrame, max_rejected: float) -> DataFrame:
    """``load_deliveries`` for written lines with their ``landing_day``."""
    spark = wh.spark
    rejected = F.col("reject_reason").isNotNull()
    lines = classified.select("landing_day", "seq", rejected.alias("rejected")).distinct()
    verdicts = lines.groupBy("landing_day").agg(F.count(F.lit(1)).alias("lines"), F.count_if("rejected").alias("rejected")).withColumn(
        "status", F.when(F.col("rejected") > max_rejected * F.col("lines"), "held").otherwise("loaded"))
    path = new_work_dir(spark, "deliveries")
    verdicts.write.parquet(path)
    verdicts = spark.read.schema(verdicts.schema).parquet(path)

    held = verdicts.where("status = 'held'").select("landing_day")
    classified.join(held, "landing_day", "left_semi").select(*S.TXN_FEED.fieldNames(), "landing_day").distinct().write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("landing_day").parquet(f"{wh.root}/HELD_LINES")
    loaded = classified.join(held, "landing_day", "left_anti")
    wh.load(loaded.drop("landing_day"), count=False, written=True)
    first = first_by(accepted_lines(loaded), ["order_id_num"], "seq", ["landing_day"])
    report = verdicts.join(first.groupBy("landing_day").agg(F.count(F.lit(1)).alias("fact_rows")), "landing_day", "left").select(
        "landing_day", "lines", "rejected", "status", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))
    # The written lines go when this returns, so the report, a row per day, is stored first.
    report.write.parquet(f"{path}-report")
    return spark.read.schema(report.schema).parquet(f"{path}-report")


def gated_warehouse_load(spark: SparkSession, source_dir: str, max_rejected: float = 0.2) -> DataFrame:
    """Load the feed into a fresh warehouse and hold back broken deliveries; report on every delivery."""
    return load_deliveries(fresh_warehouse(spark), inputs.classified(spark, source_dir), max_rejected)


# ------------------------------------------------------------ monthly publication
_PUBLISHED = "Year int, Month int, Orders long, TotalSales long, digest decimal(38,0), published_at timestamp"


def publish_months(wh: Warehouse, target: str) -> DataFrame:
    """Bring the fact published in ``target`` up to date; return the months that were renewed.

    The publication is partitioned by year and month of the order date, so a
    reader of one month opens only its files. One row per published month, with
    a digest of its fact rows, lies beside them. Only months whose rows no longer
    have that digest are written again, and each replaces its own folder. A stop
    in between leaves months whose digest is old; the next run renews them.
    """
    spark, journal = wh.spark, f"{target}/_published"
    fact = wh.read(S.FACT_TABLE).withColumns({"Year": F.year("OrderDate"), "Month": F.month("OrderDate")})
    now = fact.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Sales").alias("TotalSales"),
        F.sum(F.xxhash64(*S.TRANSACTIONS_FACT.fieldNames()).cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"))
    before = spark.read.schema(_PUBLISHED).parquet(journal) if path_exists(spark, journal) else spark.createDataFrame([], _PUBLISHED)
    before = before.groupBy("Year", "Month").agg(F.max_by("digest", "published_at").alias("known"))
    changed = now.join(before, ["Year", "Month"], "left").where("known is null or known != digest").drop("known").withColumn(
        "published_at", F.lit(dt.datetime.now(dt.timezone.utc))).checkpoint()
    if not changed.isEmpty():
        # Large months are split over several tasks, small ones share one.
        fact.join(changed.select("Year", "Month"), ["Year", "Month"], "left_semi").hint("rebalance", "Year", "Month").write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Year", "Month").parquet(target)
        changed.write.mode("append").parquet(journal)
    return changed.select("Year", "Month")


def published_fact(spark: SparkSession, target: str) -> DataFrame:
    """The published fact; filters on ``Year`` and ``Month`` leave out the files of other months."""
    months = [T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType())]
    return spark.read.schema(T.StructType([*S.TRANSACTIONS_FACT, *months])).parquet(target)


def publish_monthly_fact(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the fact of the lines landed before ``cutoff``, merge the later ones, and renew the months they changed."""
    wh, target, lines = fresh_warehouse(spark), new_work_dir(spark, "monthly-fact"), inputs.classified(spark, source_dir)
    early = F.col("landed_at") < F.lit(cutoff)
    wh.load(lines.where(early), count=False)
    publish_months(wh, target)
    wh.load(lines.where(~early), count=False)
    renewed = publish_months(wh, target).withColumn("renewed", F.lit(True))
    return published_fact(spark, target).groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Sales").alias("TotalSales")).join(renewed, ["Year", "Month"], "left").select(
        "Year", "Month", "Orders", "TotalSales", F.coalesce("renewed", F.lit(False)).alias("renewed"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each job at its default parameters.

GATED_WAREHOUSE_LOAD_SQL = "WITH " + CLASSIFIED_LINES_CTE_SQL + """,
judged AS (
    SELECT landed_at::DATE AS landing_day, count(*) AS lines, count(reject_reason) AS rejected FROM classified GROUP BY landing_day
),
firsts AS (
    SELECT arg_min(landed_at::DATE, seq) AS landing_day FROM accepted
    WHERE landed_at::DATE IN (SELECT landing_day FROM judged WHERE rejected <= 0.2 * lines) GROUP BY order_id_num
)
SELECT landing_day, lines, rejected, CASE WHEN rejected > 0.2 * lines THEN 'held' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM firsts f WHERE f.landing_day = j.landing_day) AS fact_rows
FROM judged j
"""

PUBLISH_MONTHLY_FACT_SQL = "WITH " + STAR_CTE_SQL + """,
late AS (SELECT order_id_num FROM accepted GROUP BY order_id_num HAVING arg_min(landed_at, seq) >= TIMESTAMPTZ '2020-01-01 00:00:00+00')
SELECT year(OrderDate)::INTEGER AS Year, month(OrderDate)::INTEGER AS Month, count(*) AS Orders, sum(Sales)::BIGINT AS TotalSales,
       bool_or(OrderID IN (SELECT order_id_num FROM late)) AS renewed
FROM fact GROUP BY ALL
"""
