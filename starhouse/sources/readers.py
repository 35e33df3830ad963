"""Declared-schema readers for the three source tables.

Each reader checks the column names and types of all stored files against the
declared schema (from the Parquet footers, no data scan) and fails on any
difference, so a renamed or retyped column can never load as silent NULLs.
The data is then read with the declared schema, so nothing is inferred and
Catalyst can push filters and column pruning down into the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starhouse import schema as S
from starhouse.session import stored_files


class SchemaMismatchError(ValueError):
    """A source's stored schema differs from the declared one."""


def source_path(source_dir: str, table: str) -> str:
    """Location of ``table`` in a folder of one-Parquet-per-table sources."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when names or types differ; nullability is not compared."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatchError(
            f"{what}: stored schema {_shape(found)} differs from declared {_shape(declared)}"
        )


def _column_faults(names: list[str]):
    """Arrow function from file paths to the files that lack a column, or whose footer cannot be read to tell."""
    def fault(uri: str) -> str | None:
        try:
            store, path = (fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)
        except (pa.ArrowInvalid, OSError):  # an unknown kind of store, or one whose client is not installed
            return ("PyArrow cannot open this store, so its columns stay unchecked; "
                    "keep the table in one file or on a store that PyArrow has a client for")
        lacking = set(names) - set(pq.read_schema(path, filesystem=store).names)
        return f"lacks {', '.join(sorted(lacking))}" if lacking else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            faults = pa.array([fault(uri) for uri in batch["path"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["path"], faults], ["path", "fault"]).filter(faults.is_valid())
    return run


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> None:
    """Raise when the files under ``path``, taken together, differ from ``declared``.

    Spark merges the schemas of all files in a distributed step, so a column
    renamed or retyped in any one of them is found. Where there are several
    files, a second step finds those that merely lack a column. It needs a
    file system that PyArrow can open and raises on any other.
    """
    try:
        found = spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise SchemaMismatchError(f"{path}: {error}") from error
        raise
    check_schema(found, declared, path)
    files = stored_files(spark, path).select("path")
    if len(files.take(2)) > 1:
        found = files.mapInArrow(_column_faults(declared.fieldNames()), "path string, fault string").first()
        if found is not None:
            raise SchemaMismatchError(f"{found.path}: {found.fault}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``declared`` after checking the stored schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Text files carry no types; only the header names can be checked.
        header = spark.read.option("header", "true").csv(path).columns
        if header != declared.fieldNames():
            raise SchemaMismatchError(f"{path}: header {header} differs from {declared.fieldNames()}")
        return reader.option("header", "true").option("mode", "FAILFAST").schema(declared).load(path)
    check_stored_schema(spark, path, declared, fmt)
    return spark.read.format(fmt).schema(declared).load(path)


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """All stored sales lines, replayed copies included, values unchanged."""
    return read_declared(spark, path, S.TXN_FEED)


def scan_master(spark: SparkSession, path: str) -> DataFrame:
    """All product master rows as stored; a product may have several rows."""
    return read_declared(spark, path, S.PRODUCT_MASTER)


def scan_master_changes(spark: SparkSession, path: str) -> DataFrame:
    """Master rows inserted while the feed runs, with their insert time."""
    return read_declared(spark, path, S.MASTER_CHANGES)

