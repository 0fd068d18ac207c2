"""CLI entry point: ``python -m tranchebook strategy_report -d 2026/01/30 -i IN -o OUT``."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tranchebook.config import ALL_PORTFOLIOS
from tranchebook.functions.dates import parse_report_date
from tranchebook.jobs.reports import FailurePolicy
from tranchebook.jobs.runner import JOBS, ReportOptions, run_jobs
from tranchebook.plans.activity import OPTIONAL_MEASURES
from tranchebook.session import build_session
from tranchebook.sources import feed
from tranchebook.sources.csv_files import REQUEST_FILE_LAYOUT, scan_csv
from tranchebook.sources.deliveries import LAYOUT_BY_TABLE, scan_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run the jobs named on the command line and print one JSON line per output written."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        parse_report_date(args.date)
        template = json.loads(args.template.read_bytes()) if args.template else None
    except (ValueError, OSError) as error:
        parser.error(str(error))

    spark = build_session()
    failure_policy = FailurePolicy(
        bad_dates=args.stop_on_bad_dates, conflicts=args.stop_on_conflicts
    )
    measures = tuple(OPTIONAL_MEASURES[name] for name in dict.fromkeys(args.measure))
    options = ReportOptions(args.view, failure_policy, args.csv, template, measures)
    try:
        tables = _load_tables_from_files(spark, args)
        manifest = run_jobs(
            spark, args.jobs, args.input, args.output, args.date, options, **tables
        )
    except (ValueError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: stopped: {error}\n")
    for entry in manifest.collect():
        print(json.dumps(entry.asDict()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tranchebook", description="Run month-end jobs."
    )
    parser.add_argument(
        "jobs", nargs="+", choices=list(JOBS), metavar="job", help=", ".join(JOBS)
    )
    parser.add_argument(
        "-d", "--date", help="report date as yyyy/MM/dd (default: today)"
    )
    parser.add_argument(
        "-i", "--input", required=True, help="folder of the input tables"
    )
    parser.add_argument("-o", "--output", required=True, help="folder to publish into")
    parser.add_argument(
        "--view", default=ALL_PORTFOLIOS, help="total only this portfolio name"
    )
    parser.add_argument(
        "--csv", action="store_true", help="also export each section as CSV"
    )
    parser.add_argument(
        "--template",
        type=Path,
        metavar="JSON",
        help="export under these labels per section",
    )
    parser.add_argument(
        "--measure",
        action="append",
        default=[],
        choices=OPTIONAL_MEASURES,
        help="also show this",
    )

    validation_group = parser.add_argument_group("faults that stop a report")
    validation_group.add_argument(
        "--stop-on-bad-dates", action="store_true", help="a date is unreadable"
    )
    validation_group.add_argument(
        "--stop-on-conflicts", action="store_true", help="attribute rows conflict"
    )

    file_group = parser.add_argument_group(
        "files, or folders of files, in place of input tables"
    )
    for layout in LAYOUT_BY_TABLE.values():
        file_group.add_argument(
            f"--{layout.kind}", metavar="PATH", help=" or ".join(layout.formats)
        )
        file_group.add_argument(
            f"--{layout.kind}-sheet",
            metavar="NAME",
            default=layout.sheet,
            help="(%(default)s)",
        )
    file_group.add_argument("--requests", metavar="PATH", help="request lists as CSV")
    file_group.add_argument(
        "--replies", metavar="PATH", help="saved JSON replies of the positions feed"
    )
    return parser


def _load_tables_from_files(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    tables = {}
    for table, layout in LAYOUT_BY_TABLE.items():
        if path := getattr(args, layout.kind):
            sheet_layout = replace(layout, sheet=getattr(args, f"{layout.kind}_sheet"))
            tables[table] = scan_files(
                spark, path, sheet_layout, args.stop_on_bad_dates
            )
    if args.requests:
        tables["security_requests"] = scan_csv(
            spark, args.requests, REQUEST_FILE_LAYOUT
        )
    if args.replies:
        as_of = parse_report_date(args.date)
        tables["feed_responses"] = feed.read_response_files(
            spark, args.replies, feed.POSITIONS, as_of
        )
    return tables


if __name__ == "__main__":
    main()
