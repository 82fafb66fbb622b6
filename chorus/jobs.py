"""Command-line entry for spark-submit.

    spark-submit chorus/jobs.py csv-report <log folder> <directory csv> <output folder>
    spark-submit chorus/jobs.py report <tables folder> <output folder>
    spark-submit chorus/jobs.py validate-log <tables folder> <output folder>
    spark-submit chorus/jobs.py full-refresh <tables folder> <work folder> --url URL --table NAME
        [--splits N] [--property key=value ...]

``csv-report`` computes the group report from a folder of headerless log CSV files
and a header directory CSV; ``report`` does the same from the Parquet tables of a
folder; both write the report as CSV with a header to a new folder.
``validate-log`` writes the log tagged with format statuses, partitioned by status,
and prints the counts.  ``full-refresh`` loads the log into a fresh database table,
imports it in parallel id ranges and writes the report under the work folder.
"""

from __future__ import annotations

import argparse
import sys

from chorus.plans.files import USAGE, csv_report_job


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chorus")
    sub = parser.add_subparsers(dest="command", required=True)
    csv_report = sub.add_parser("csv-report", help="report from log CSV files and a directory CSV")
    csv_report.add_argument("paths", nargs="*")
    report = sub.add_parser("report", help="report from a folder of Parquet tables")
    report.add_argument("tables")
    report.add_argument("output")
    validate = sub.add_parser("validate-log", help="tag log rows with format statuses")
    validate.add_argument("tables")
    validate.add_argument("output")
    refresh = sub.add_parser("full-refresh", help="load, import and report through a database")
    refresh.add_argument("tables")
    refresh.add_argument("work")
    refresh.add_argument("--url", required=True)
    refresh.add_argument("--table", required=True)
    refresh.add_argument("--splits", type=int, default=8)
    refresh.add_argument("--property", action="append", default=[], help="JDBC connection property key=value")
    return parser


def parse(argv: list[str]) -> argparse.Namespace:
    """Parse and check arguments before any Spark work starts."""
    args = _parser().parse_args(argv)
    if args.command == "csv-report" and len(args.paths) < 3:
        raise SystemExit(USAGE)
    if args.command == "full-refresh":
        if args.splits < 1:
            raise SystemExit("--splits must be a positive integer")
        if any("=" not in p for p in args.property):
            raise SystemExit("--property takes key=value")
    return args


def main(argv: list[str]) -> int:
    args = parse(argv)
    from chorus.session import build_session, size_shuffles

    spark = build_session(f"chorus-{args.command}")
    size_shuffles(spark, *(args.paths[:2] if args.command == "csv-report" else [args.tables]))
    if args.command == "csv-report":
        csv_report_job(spark, args.paths).show(20, truncate=False)
    elif args.command == "report":
        from chorus.operators import activity
        from chorus.sources import csv_files
        from chorus.sources.tables import group_directory, message_log

        report = activity.messages_per_user(message_log(spark, args.tables), group_directory(spark, args.tables))
        csv_files.write_report_csv(report, args.output)
        csv_files.read_report_csv(spark, args.output).show(20, truncate=False)
    elif args.command == "validate-log":
        from chorus.plans.quality import validate_log_rows

        validate_log_rows(spark, args.tables, args.output).show(truncate=False)
    elif args.command == "full-refresh":
        from chorus.plans.refresh import full_refresh_report
        from chorus.sources.tables import group_directory, message_log

        properties = dict(p.split("=", 1) for p in args.property)
        full_refresh_report(
            spark, message_log(spark, args.tables), group_directory(spark, args.tables),
            args.url, args.table, args.splits, args.work, properties,
        ).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
