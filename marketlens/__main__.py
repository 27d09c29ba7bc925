"""Command line: run one report or publish them all.

    spark-submit --py-files marketlens.zip marketlens/__main__.py report monthly_revenue \\
        --tables hdfs:///marketplace --output hdfs:///reports/monthly_revenue
    python -m marketlens publish --tables /data/marketplace --output /data/reports
    python -m marketlens stream review_dedup --source /landing/order_reviews \\
        --stored /tables/clean_reviews --checkpoint /checkpoints/review_dedup

Without ``--output`` the first ``--rows`` rows of a report are printed.
"""

from __future__ import annotations

import argparse

from marketlens.plans.catalog import ALL_REPORTS
from marketlens.plans.jobs import publish_marketplace_reports
from marketlens.session import build_session
from marketlens.sources import store
from marketlens.streaming import jobs as streams

#: Streaming job name -> (job function, whether it needs the lookup tables).
STREAMS = {
    "review_dedup": (streams.stream_review_dedup, False),
    "monthly_revenue": (streams.stream_monthly_revenue, True),
    "orders_by_status": (streams.stream_orders_by_status, False),
    "new_customers_by_month": (streams.stream_new_customers_by_month, False),
}


def main(argv=None) -> None:
    """Parse the command line and run the chosen report, publish or stream."""
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="compute one report")
    report.add_argument("name", choices=sorted(ALL_REPORTS))
    report.add_argument("--tables", required=True, help="folder with <table>.parquet datasets")
    report.add_argument("--output", help="stored table folder for the result")
    report.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    publish = sub.add_parser("publish", help="load, clean and publish every report")
    publish.add_argument("--tables", required=True)
    publish.add_argument("--output", required=True)
    stream = sub.add_parser("stream", help="run a streaming job over arriving files")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder where new Parquet files land")
    stream.add_argument("--stored", required=True, help="stored result table folder")
    stream.add_argument("--checkpoint", required=True, help="shared checkpoint folder")
    stream.add_argument("--tables", help="folder with the lookup tables (monthly_revenue, "
                                         "new_customers_by_month)")
    stream.add_argument("--until-caught-up", action="store_true",
                        help="process what has arrived, then stop")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=None)
    if args.command == "report":
        df = ALL_REPORTS[args.name](spark, args.tables)
        if args.output:
            print(f"{store.replace_table(spark, df, args.output).count()} rows -> {args.output}")
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "publish":
        publish_marketplace_reports(spark, args.tables, args.output).show(100, truncate=False)
    else:
        job, needs_tables = STREAMS[args.job]
        if needs_tables and not args.tables:
            parser.error(f"{args.job} needs --tables")
        lookup = (args.tables,) if needs_tables else ()
        query = job(spark, args.source, *lookup, args.stored, args.checkpoint,
                    available_now=args.until_caught_up)
        query.awaitTermination()


if __name__ == "__main__":
    main()
