"""Command-line entry for running the jobs with spark-submit.

    spark-submit donata/cli.py report hourly_totals --tables <dir> --out <dir>
    spark-submit donata/cli.py ingest --tables <dir> --out <dir>
    spark-submit donata/cli.py upsert --tables <dir> --store <dir> [--through-day yyyy-MM-dd]
    spark-submit donata/cli.py compact --store <dir> [--keep-days 7]
    spark-submit donata/cli.py current --tables <dir> --store <dir>
    spark-submit donata/cli.py report-job --tables <dir> --out <dir> [--bucket b ...] [--key-prefix p]
    spark-submit donata/cli.py stream-ingest --landing <dir> --out <dir> --checkpoint <dir>

``--tables`` names the folder holding ``donations.parquet``,
``donation_json.parquet`` and ``category_groups.parquet``. Reports are written
as Parquet to ``--out`` (replacing earlier output).
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from donata.plans import reports, storage
from donata.plans.current_records import merge_current_donations
from donata.plans.hourly_store import HourlyTotalsStore, upsert_hourly_totals
from donata.plans.report_job import run_donation_report
from donata.streaming.landing_stream import landing_stream, start_ingest

_NOT_REPORTS = {"donations", "landing_lines", "category_groups"}


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and name not in _NOT_REPORTS
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="donata")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one report and write it as Parquet")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)

    ing = sub.add_parser("ingest", help="load landed JSON Lines into a date-partitioned table")
    ing.add_argument("--tables", required=True)
    ing.add_argument("--out", required=True)

    ups = sub.add_parser("upsert", help="merge new landing days into stored hourly totals")
    ups.add_argument("--tables", required=True)
    ups.add_argument("--store", required=True)
    ups.add_argument("--through-day")

    fold = sub.add_parser("compact", help="fold all but the last landing days of stored hourly totals")
    fold.add_argument("--store", required=True)
    fold.add_argument("--keep-days", type=int, default=7)

    now = sub.add_parser("current", help="merge landed records into the stored current record of each id")
    now.add_argument("--tables", required=True)
    now.add_argument("--store", required=True)

    job = sub.add_parser("report-job", help="the end-to-end batch report job")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--bucket", action="append")
    job.add_argument("--key-prefix")
    job.add_argument("--charity", default="Lantern Harbor Relief")
    job.add_argument("--category", default="B")

    st = sub.add_parser("stream-ingest", help="continuously ingest newly landed files")
    st.add_argument("--landing", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--max-files-per-trigger", type=int, default=100)
    st.add_argument("--once", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"donata-{args.command}").getOrCreate()

    if args.command == "report":
        getattr(reports, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "ingest":
        storage.ingest_donation_json(reports.landing_lines(spark, args.tables), args.out)
    elif args.command == "upsert":
        upsert_hourly_totals(
            reports.landing_lines(spark, args.tables), args.store, args.through_day
        )
    elif args.command == "compact":
        HourlyTotalsStore(spark, args.store).compact(args.keep_days)
    elif args.command == "current":
        merge_current_donations(reports.landing_lines(spark, args.tables), args.store)
    elif args.command == "report-job":
        run_donation_report(
            spark,
            reports.landing_lines(spark, args.tables),
            args.out,
            charity=args.charity,
            category=args.category,
            buckets=args.bucket,
            key_prefix=args.key_prefix,
        )
    elif args.command == "stream-ingest":
        stream = landing_stream(spark, args.landing, args.max_files_per_trigger)
        start_ingest(stream, args.out, args.checkpoint, available_now=args.once).awaitTermination()


if __name__ == "__main__":
    main()
