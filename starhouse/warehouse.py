"""Path-based Parquet warehouse with insert-if-absent loading.

Each table lives in ``<root>/<TABLE>/``. Keys are enforced by the loader, not
by the storage: a batch is first reduced to one row per key (first-wins by
``seq``), then anti-joined against the stored keys, and only the remainder is
appended. Appends are separate write jobs, each committed atomically by
Spark's file commit protocol, so a load that stops between tables and is run
again appends exactly what is missing: the rerun's anti-join sees what the
first attempt already stored. Dimensions are written before the fact, so no
reader sees a fact row without its members.

Parquet has no primary keys or ``MERGE``; this single-writer protocol is
what keeps the tables keyed. Stored rows are never rewritten except by the
operations that replace a table as a whole: the quarantine update of a
reprocess, the full-refresh snapshot, compaction and withdrawals. These write a
new version of the table beside the old one.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse import schema as S
from starhouse.operators.lines import accepted_lines, rejected_lines
from starhouse.operators.reports import monthly_summary
from starhouse.operators.star import Star, build_star, quarantine_rows, sold_master_rows
from starhouse.session import path_exists, stored_files, written_copy

# Table name -> (schema, key columns) for everything the loader writes.
LOADED_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    **S.STAR_TABLES,
    S.QUARANTINE_TABLE: (S.QUARANTINE, S.LINE_COLUMNS),
    S.LOAD_LOG_TABLE: (S.LOAD_LOG, ("load_id",)),
    S.CHUNK_SIZES_TABLE: (S.CHUNK_SIZES, ("load_id",)),
    S.SUMMARY_TABLE: (S.SALES_SUMMARY, ("load_id",)),
}


_DATABASES = "name string"  # catalog databases that name tables of a warehouse


@dataclass(frozen=True)
class Append:
    """Outcome of one insert-if-absent write."""

    written: int | None
    stored: int | None
    rows: DataFrame | None


# Source column of each single-column table key among the classified lines.
KEY_SOURCES = {
    "PRODUCT_DIM": "product_id_num",
    "SUPPLIER_DIM": "supplier_id",
    "CUSTOMER_DIM": "customer_id_num",
    "STORE_DIM": "store_id",
    "TIME_DIM": "order_date_clean",
    S.FACT_TABLE: "order_id_num",
}


def lines_to_load(classified: DataFrame, *more: str) -> DataFrame:
    """What a load reads of its lines, and the columns ``more``; the text as it came is left only on rejected lines."""
    rejected, master = F.col("reject_reason").isNotNull(), ["product_name", "price", "supplier_name", "store_name"]
    raw = [c for c in (*S.LINE_COLUMNS, "landed_at") if c not in ("customer_name", "gender")]
    return classified.select("seq", "reject_reason", *KEY_SOURCES.values(), "customer_name", "gender", *master, "sales",
                             *[F.when(rejected, F.col(c)).alias(c) for c in raw], *more)


def load_stats(classified: DataFrame) -> dict:
    """One pass over the classified lines: line counts, the seq range and the
    lowest and highest key of each table among the accepted lines."""
    accepted = F.col("reject_reason").isNull()
    aggs = [F.count(F.lit(1)).alias("stored_lines"),
            F.count(F.when(accepted, 1)).alias("accepted_lines"),
            F.count(F.when(~accepted, 1)).alias("rejected_lines"),
            F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq")]
    for table, column in KEY_SOURCES.items():
        aggs += [F.min(F.when(accepted, F.col(column))).alias(f"{table}_lo"),
                 F.max(F.when(accepted, F.col(column))).alias(f"{table}_hi")]
    row = classified.agg(*aggs).first().asDict()
    row["bounds"] = {t: (row[f"{t}_lo"], row[f"{t}_hi"]) for t in KEY_SOURCES}
    return row


def reject_ranges(classified: DataFrame) -> list[tuple]:
    """Lowest and highest order id of the rejected lines, as text, for each kind of id.

    Numbers of one length are a kind, so that ids of a few odd lines do not
    widen the ranges of the others. Lines without an order id give (None, None).
    """
    number = F.col("order_id").rlike("^[0-9]{1,20}$")
    kind = F.when(F.col("order_id").isNull(), -1).when(number, F.length("order_id")).otherwise(0)
    found = rejected_lines(classified).groupBy(kind).agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"))
    return [(r.low, r.high) for r in found.collect()]


class Warehouse:
    """The star, the quarantine and the snapshot table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ layout
    def path(self, table: str) -> str:
        """The folder of the table's version in force."""
        return self._version(table, self._current_version(table))

    def schema_of(self, table: str) -> T.StructType:
        if table == S.SNAPSHOT_TABLE:
            return S.STOREANALYSIS_TABLE
        return LOADED_TABLES[table][0]

    def key_of(self, table: str) -> tuple[str, ...]:
        return LOADED_TABLES[table][1]

    def create(self) -> Warehouse:
        """Create every loaded table that does not exist yet, empty."""
        for table, (schema, _) in LOADED_TABLES.items():
            if not path_exists(self.spark, self.path(table)):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(table))
        return self

    def read(self, table: str) -> DataFrame:
        """A stored table with its declared schema; the file list is taken now.

        A table not written yet reads as empty.
        """
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], self.schema_of(table))
        return self.spark.read.schema(self.schema_of(table)).parquet(self.path(table))

    def star(self) -> Star:
        r = self.read
        return Star(fact=r("Transactions_Fact"), product=r("PRODUCT_DIM"),
                    supplier=r("SUPPLIER_DIM"), customer=r("CUSTOMER_DIM"),
                    store=r("STORE_DIM"), time=r("TIME_DIM"))

    def count(self, table: str) -> int:
        return self.read(table).count()

    # ------------------------------------------------------------ loading
    def absent_rows(self, table: str, rows: DataFrame, bounds: tuple | list[tuple] | None = None) -> DataFrame:
        """Rows of ``rows`` whose key is not stored in ``table`` yet.

        ``bounds`` (lowest, highest) of a single-column key restricts the
        stored keys read to that range; the filter reaches the Parquet scan,
        so row groups outside the batch's key range are skipped. For the
        quarantine it holds the ranges of ``reject_ranges``.
        """
        schema, keys = LOADED_TABLES[table]
        stored = self.read(table)
        rows = rows.select(*schema.fieldNames())
        if table == S.QUARANTINE_TABLE:
            # Keyed on seven nullable columns: compare as one struct, where
            # NULL fields are equal.
            if bounds is not None:
                order = F.col(keys[0])
                near = [order.isNull() if low is None else order.between(F.lit(low), F.lit(high)) for low, high in bounds]
                stored = stored.where(reduce(lambda a, b: a | b, near, F.lit(False)))
            stored_keys = stored.select(F.struct(*keys).alias("_key"))
            return rows.join(stored_keys, F.struct(*[rows[k] for k in keys]) == stored_keys["_key"],
                             "left_anti")
        stored_keys = stored.select(*keys)
        if bounds is not None and len(keys) == 1 and None not in bounds:
            stored_keys = stored_keys.where(F.col(keys[0]).between(F.lit(bounds[0]), F.lit(bounds[1])))
        return rows.join(stored_keys, list(keys), "left_anti")

    def append_absent(self, table: str, rows: DataFrame, keep: bool = False, count: bool = True,
                      bounds: tuple | list[tuple] | None = None) -> Append:
        """Append rows with new keys.

        With ``keep`` the appended rows are first frozen by a reliable
        checkpoint so they can be returned after the table has changed.
        With ``count`` the stored rows are counted before and after (a
        footer read per file; streaming loads skip it). Rows are written
        sorted by key within each file, which keeps Parquet min/max
        statistics tight for later key-range reads.
        """
        before = self.count(table) if count else None
        delta = self.absent_rows(table, rows, bounds)
        if keep:
            delta = delta.checkpoint(eager=True)
        keys = LOADED_TABLES[table][1]
        delta.sortWithinPartitions(*keys).write.mode("append").parquet(self.path(table))
        after = self.count(table) if count else None
        written = after - before if count else None
        return Append(written, after, delta if keep else None)

    def load(self, classified: DataFrame, keep: tuple[str, ...] = (), quarantine: bool = True,
             count: bool = True, after_dimensions: Callable[[], None] | None = None,
             load_id: str | None = None, summarize: bool = False, written: bool = False) -> dict[str, Append]:
        """Insert-if-absent the star and quarantine of ``classified`` lines.

        Five dimensions first, then the fact, then the quarantine, then one
        row in the load log. The classified lines feed all the writes, so
        they are written to a work folder for the duration of the load, unless
        ``written`` says that they come from such a folder already. One
        pass over them gives the line counts for the log and the key range
        of every table, which bounds the stored keys each anti-join reads.
        Tables named in ``keep`` also return their appended rows.
        ``after_dimensions`` runs between the dimension and fact writes (a
        hook for progress reporting and for testing recovery from a stop at
        that point). ``load_id`` names the load in the log (a streamed
        micro-batch passes its batch id, so a replayed batch logs once).

        With ``summarize`` the monthly sales of the new fact rows are added to
        the summary table, just before the fact. Both appends are atomic and
        the summary's is keyed by ``load_id``, so a load that stops between
        them and runs again over the same lines and master data counts once.
        """
        if not written:
            with written_copy(lines_to_load(classified)) as lines:
                return self.load(lines, keep, quarantine, count, after_dimensions, load_id, summarize, written=True)
        load_id = load_id or f"load-{uuid.uuid4().hex[:12]}"
        sold = sold_master_rows(accepted_lines(classified)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            star = build_star(classified, sold)
            stats = load_stats(classified)
            bounds = stats["bounds"]
            result: dict[str, Append] = {}
            for table in S.DIMENSION_TABLES:
                result[table] = self.append_absent(table, star.table(table), table in keep, count,
                                                   bounds.get(table))
            if after_dimensions is not None:
                after_dimensions()
            if summarize:
                new = self.absent_rows(S.FACT_TABLE, star.fact, bounds.get(S.FACT_TABLE))
                self.append_absent(S.SUMMARY_TABLE, monthly_summary(new).withColumn("load_id", F.lit(load_id)), count=False)
            result[S.FACT_TABLE] = self.append_absent(S.FACT_TABLE, star.fact, S.FACT_TABLE in keep, count,
                                                      bounds.get(S.FACT_TABLE))
            if quarantine:
                result[S.QUARANTINE_TABLE] = self.append_absent(
                    S.QUARANTINE_TABLE, quarantine_rows(classified), S.QUARANTINE_TABLE in keep, count,
                    reject_ranges(classified))
            self._log(load_id, stats)
            return result
        finally:
            sold.unpersist()

    def _log(self, load_id: str, stats: dict) -> None:
        row = (load_id, dt.datetime.now(dt.timezone.utc), stats["stored_lines"], stats["accepted_lines"],
               stats["rejected_lines"], stats["min_seq"], stats["max_seq"])
        self.append_absent(S.LOAD_LOG_TABLE, self.spark.createDataFrame([row], S.LOAD_LOG), count=False)

    # ------------------------------------------------------------ catalog
    def register(self, database: str = "sales_dw") -> list[str]:
        """Create (or replace) catalog tables over this warehouse's folders.

        ``CREATE TABLE ... USING parquet LOCATION`` with the declared
        columns, so SQL users query ``sales_dw.Transactions_Fact`` and the
        rest by name; the data stays where the loader writes it, and new
        appends show on the next query. Returns the qualified table names.
        """
        self.create()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog'")
        names = []
        for table in (*S.DIMENSION_TABLES, S.FACT_TABLE, S.QUARANTINE_TABLE, S.LOAD_LOG_TABLE):
            names.append(self.register_table(database, table))
        return names

    def register_table(self, database: str, table: str) -> str:
        """Create (or replace) one catalog table over the table's version in force; return its name."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema_of(table).fields)
        name = f"{database}.{table}"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{self.path(table)}'")
        self.spark.createDataFrame([(database,)], _DATABASES).write.mode("append").parquet(f"{self.root}/_databases")
        return name

    def _repoint(self, table: str, path: str) -> None:
        """Let the catalog tables that read this warehouse's ``table`` read its new version."""
        if not path_exists(self.spark, f"{self.root}/_databases"):
            return
        for database, in self.spark.read.schema(_DATABASES).parquet(f"{self.root}/_databases").distinct().collect():
            name = f"{database}.{table}"
            if self.spark.catalog.tableExists(name):
                location = self.spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first().data_type
                # The name may have gone to another warehouse since.
                if f"{self.root.split(':')[-1].lstrip('/')}/" in location:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")

    # ------------------------------------------------------------ rewrites
    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a table's content with ``rows``, which may be computed from it.

        The rows go to a new version folder, which readers use from the moment
        Spark has committed it. A stop before that leaves the old version in
        force, and results already read from it stay readable. Catalog tables follow.
        """
        target = self._version(table, self._current_version(table) + 1)
        rows.select(*self.schema_of(table).fieldNames()).write.mode("overwrite").parquet(target)
        self._repoint(table, target)

    def compact(self, table: str, file_bytes: int = 256 << 20) -> tuple[int, int]:
        """Rewrite a table into files of about ``file_bytes``; return its file counts before and after.

        No row changes. A table that would not get fewer files is left alone.
        """
        files = stored_files(self.spark, self.path(table)).agg(F.count("*").alias("n"), F.sum("length").alias("size")).first()
        wanted = max(1, math.ceil((files.size or 0) / file_bytes))
        if wanted >= files.n:
            return files.n, files.n
        keys = self.key_of(table)
        self.replace(table, self.read(table).repartitionByRange(wanted, *keys).sortWithinPartitions(*keys))
        return files.n, stored_files(self.spark, self.path(table)).count()

    def log_sizes(self, load_id: str) -> None:
        """Record the stored rows of every table after a load, once per ``load_id``."""
        sizes = [self.count(t) for t in (*S.DIMENSION_TABLES, S.FACT_TABLE, S.QUARANTINE_TABLE)]
        self.append_absent(S.CHUNK_SIZES_TABLE, self.spark.createDataFrame([(load_id, *sizes)], S.CHUNK_SIZES), count=False)

    def _version(self, table: str, number: int) -> str:
        return f"{self.root}/{table}" + (f"__v{number}" if number else "")

    def _current_version(self, table: str) -> int:
        number = 0
        while path_exists(self.spark, f"{self._version(table, number + 1)}/_SUCCESS"):
            number += 1
        return number


def load_counts(result: dict[str, Append], spark: SparkSession,
                tables: Sequence[str] = (*S.DIMENSION_TABLES, S.FACT_TABLE)) -> DataFrame:
    """The per-table write report as a (small, one row per table) DataFrame."""
    rows = [(t, result[t].written, result[t].stored) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_written long, rows_stored long")
