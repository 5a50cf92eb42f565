"""Command line: run a job over stored tables.

    python -m tidewater orders-report --feed LANDING_ROOT --customers PATH --target PATH --out FOLDER
    python -m tidewater orders-daily  --feed LANDING_ROOT --customers PATH --target PATH --file NAME --out FOLDER
    python -m tidewater users         --responses PATH --users PATH --out FOLDER
    python -m tidewater datasets      --root DATASETS_ROOT --table PATH --checkpoint PATH

Tables are Parquet folders; ``--feed`` is the root below which landed order
CSV files lie.  Run with ``python -m tidewater ...`` (the master comes from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``) or submit this file with
``spark-submit --py-files tidewater.zip tidewater/__main__.py ...``.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.session import build_session, run_storage


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="job", required=True)
    rep = sub.add_parser("orders-report", help="merge every landed file and rebuild the report")
    daily = sub.add_parser("orders-daily", help="merge one landed file and rebuild the report")
    for p in (rep, daily):
        p.add_argument("--feed", required=True)
        p.add_argument("--customers", required=True)
        p.add_argument("--target", required=True)
        p.add_argument("--out", required=True)
    daily.add_argument("--file", required=True, help="landed file name below the feed root")
    users = sub.add_parser("users", help="append accepted users from stored API responses")
    users.add_argument("--responses", required=True)
    users.add_argument("--users", required=True)
    users.add_argument("--out", required=True)
    ds = sub.add_parser("datasets", help="consume new dataset files once")
    ds.add_argument("--root", required=True)
    ds.add_argument("--table", required=True)
    ds.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    with run_storage(spark):
        if args.job in ("orders-report", "orders-daily"):
            from tidewater.plans import orders
            from tidewater.sources.order_files import read_order_files
            raw = read_order_files(spark, args.feed, [args.file] if args.job == "orders-daily" else None)
            customers = spark.read.parquet(args.customers)
            target = spark.read.parquet(args.target)
            if args.job == "orders-report":
                report = orders.run_orders_job(spark, raw, customers, target, args.out)["reporting_table_essential"]
            else:
                report = orders.run_daily_file(spark, raw, customers, target, args.file, args.out)
            print(f"essential report: {report.count()} rows in {args.out}/reporting_table_essential")
        elif args.job == "users":
            from tidewater.plans.users import run_user_ingestion
            table = run_user_ingestion(spark, spark.read.parquet(args.responses), args.users, args.out)
            print(f"users table: {table.count()} rows in {args.users}")
        else:
            from tidewater.streaming.datasets import consume_dataset_updates
            table = consume_dataset_updates(spark, args.root, args.table, args.checkpoint)
            print(f"consumed lines: {table.count()} rows in {args.table}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
