"""Command line: load a warehouse, run a report, or keep a stream running.

    python -m starhouse load   --sources DIR --warehouse DIR
    python -m starhouse report --sources DIR --warehouse DIR --name top_weekend_products
    python -m starhouse stream --sources DIR --warehouse DIR --lines GLOB --checkpoint DIR

The session comes from ``spark-submit`` settings (or local mode when run
directly); set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from starhouse.operators import reports
from starhouse.operators.cleanse import master_first_per_product
from starhouse.plans import inputs
from starhouse.session import build_session
from starhouse.streaming import landing_stream, start_warehouse_stream
from starhouse.warehouse import Warehouse

REPORTS = {
    "supplier_sales_drilldown": reports.supplier_sales_drilldown,
    "product_month_rollup": reports.product_month_rollup,
    "top_weekend_products": reports.top_weekend_products,
    "top_weekend_products_ci": reports.top_weekend_products_ci,
    "product_quarterly_pivot": reports.product_quarterly_pivot,
    "supplier_id_anomalies": reports.supplier_id_anomalies,
    "store_product_sales": reports.store_product_sales,
    "store_slice_monthly": reports.store_slice_monthly,
    "supplier_monthly_performance": reports.supplier_monthly_performance,
    "top_customers": reports.top_customers,
    "customer_store_monthly_sales": reports.customer_store_monthly_sales,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse")
    parser.add_argument("command", choices=["load", "report", "stream"])
    parser.add_argument("--sources", required=True, help="folder of txn_feed / product_master Parquet")
    parser.add_argument("--warehouse", required=True, help="warehouse folder")
    parser.add_argument("--name", choices=sorted(REPORTS), help="report to run")
    parser.add_argument("--output", help="folder to write the whole report to, as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="report rows to print without --output")
    parser.add_argument("--lines", help="glob of landed feed files to stream")
    parser.add_argument("--checkpoint", help="streaming checkpoint folder")
    parser.add_argument("--every", default="1 minute", help="streaming trigger interval")
    args = parser.parse_args(argv)

    spark = build_session("starhouse")
    wh = Warehouse(spark, args.warehouse)
    if args.command == "load":
        result = wh.load(inputs.classified(spark, args.sources))
        for table, outcome in result.items():
            print(f"{table}: {outcome.written} rows written, {outcome.stored} stored")
    elif args.command == "report":
        if not args.name:
            parser.error("report needs --name")
        report = REPORTS[args.name](wh.star())
        if args.output:
            report.write.parquet(args.output)
        else:
            report.show(args.rows, truncate=False)
    else:
        if not (args.lines and args.checkpoint):
            parser.error("stream needs --lines and --checkpoint")
        lines = landing_stream(spark, args.lines, sample_path=args.lines)
        query = start_warehouse_stream(
            lines, wh, lambda: master_first_per_product(inputs.master(spark, args.sources)),
            args.checkpoint, available_now=False, processing_time=args.every)
        query.awaitTermination()


if __name__ == "__main__":
    main()
