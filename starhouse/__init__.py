"""Near-real-time retail sales warehouse on Apache Spark.

Sales lines land from an order system, are cleaned, joined to denormalised
product/supplier/store master data and loaded into a star schema of five
dimensions and one fact, with rejected lines quarantined under a reason.
Reports (drill-down, rollup, slice, pivot, top-k, anomalies) run on top.

Layout:
    sources/    declared-schema readers and the incremental extract
    functions/  column expressions that parse ids, prices, dates and sales
    operators/  DataFrame -> DataFrame transforms (cleanse, enrich, star, audit)
    warehouse   the Parquet warehouse and its insert-if-absent loading
    plans/      end-to-end jobs taking (spark, source_dir)
    streaming/  Structured Streaming loaders
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
