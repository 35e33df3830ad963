"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str, tables=("txn_feed", "product_master", "master_changes")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def multiset(rows):
    return sorted(norm_rows(rows), key=sort_key)


def compare(spark_df, con, sql, ordered=False):
    """Return (ok, message) for a Spark DataFrame against DuckDB SQL."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    cols = spark_df.columns
    if ordered:
        a, b = norm_rows(got), norm_rows(want)
    else:
        a, b = multiset(got), multiset(want)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_duck = [r for r in b if r not in sa][:5]
    return False, (f"columns {cols}: spark {len(a)} rows, duckdb {len(b)} rows; "
                   f"only spark {only_spark}; only duckdb {only_duck}")


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
