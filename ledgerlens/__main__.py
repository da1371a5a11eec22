"""Command line: list the reports, run one report, or run a whole job.

    python -m ledgerlens list
    python -m ledgerlens report NAME ROOT [--out PATH] [--format parquet|csv] [--show N]
    python -m ledgerlens job NAME ROOT --database DB
    python -m ledgerlens stream NAME SOURCE TARGET --checkpoint PATH [--max-files N] [--continuous]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import folder_reports, jobs
from ledgerlens.streaming import jobs as streams

JOBS = {
    "load_scheme_tables": jobs.load_scheme_tables,
    "load_card_tables": jobs.load_card_tables,
    "load_commerce_tables": jobs.load_commerce_tables,
    "scheme_reliability_report_job": jobs.scheme_reliability_report_job,
    "card_activity_report_job": jobs.card_activity_report_job,
    "commerce_report_job": jobs.commerce_report_job,
}

# Streaming jobs; TARGET is a parquet folder for the first two and a catalog table
# for the others.
STREAMS = {
    "ingest_scheme_payments": streams.ingest_scheme_payments,
    "dedupe_card_payments": streams.dedupe_card_payments,
    "hourly_timeout_counts": streams.hourly_timeout_counts,
    "upsert_scheme_payment_state": streams.upsert_scheme_payment_state,
}


def report_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(folder_reports, inspect.isfunction)
                  if f.__module__ == folder_reports.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list reports and jobs")
    rep = sub.add_parser("report", help="run one report over a folder of raw tables")
    rep.add_argument("name")
    rep.add_argument("root")
    rep.add_argument("--out", help="write the result here (replacing it) instead of showing it")
    rep.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    rep.add_argument("--show", type=int, default=20)
    job = sub.add_parser("job", help="load raw tables and write reports into a catalog database")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("root")
    job.add_argument("--database", required=True)
    job.add_argument("--input-format", default="parquet", choices=["parquet", "orc", "csv", "json"])
    stream = sub.add_parser("stream", help="run a streaming job over a folder of arriving parquet files")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("source")
    stream.add_argument("target")
    stream.add_argument("--checkpoint", required=True, help="the query's progress folder; reuse it to resume")
    stream.add_argument("--max-files", type=int, help="files read per micro-batch")
    stream.add_argument("--continuous", action="store_true",
                        help="keep running until stopped, instead of processing what has arrived and stopping")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names() + sorted(JOBS) + sorted(STREAMS)))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerlens-{args.name}").getOrCreate()
    if args.command == "report":
        if args.name not in report_names():
            parser.error(f"unknown report {args.name}")
        df = getattr(folder_reports, args.name)(spark, args.root)
        if args.out:
            writer = df.write.mode("overwrite").format(args.format)
            if args.format == "csv":
                writer = writer.option("header", True)
            writer.save(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.command == "stream":
        query = STREAMS[args.name](spark, args.source, args.target, args.checkpoint,
                                   max_files_per_trigger=args.max_files, available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        return 0
    jobs.ensure_database(spark, args.database)
    JOBS[args.name](spark, args.root, args.database, args.input_format).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
