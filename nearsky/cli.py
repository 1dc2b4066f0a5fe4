"""Command-line interface. See ``python -m nearsky --help``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearsky import plans
from nearsky.operators import report
from nearsky.operators.sampling import check_sample_size
from nearsky.plans.reports import SAMPLE_LIMIT, SAMPLE_SIZE
from nearsky.session import build_session
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources import deliveries
from nearsky.sources.files import replace_table
from nearsky.sources.report_files import write_report
from nearsky.sources.tables import REPORT_INPUTS, read_parquet


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as error:
        print(f"nearsky: {error}", file=sys.stderr)
        return 1
    args.action(args)
    return 0


def _validate_args(args: argparse.Namespace) -> None:
    """Fail fast on invalid arguments before starting Spark."""
    if args.command == "report":
        check_sample_size(args.size, args.limit)
    if (
        args.command == "run"
        and args.output
        and "output" not in inspect.signature(plans.get_jobs()[args.job]).parameters
    ):
        raise ValueError(
            f"{args.job} writes no files of its own; use --result to save what it returns"
        )


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SETTINGS.seed,
        help="fixes the sample and the days",
    )
    settings_parser.add_argument(
        "--year",
        type=int,
        default=DEFAULT_SETTINGS.year,
        help="the year that days are drawn from",
    )
    settings_parser.add_argument(
        "--uniform-days",
        action="store_true",
        help="make every day of the year equally likely",
    )
    settings_parser.add_argument(
        "--zone",
        default=DEFAULT_SETTINGS.zone,
        help="the time zone of the printed midnights",
    )

    paths_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    for name in REPORT_INPUTS:
        paths_parser.add_argument(
            f"--{name.replace('_', '-')}", required=True, metavar="LOCATION"
        )
    paths_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="earlier output there is replaced",
    )

    format_parser = argparse.ArgumentParser(add_help=False, parents=[paths_parser])
    format_parser.add_argument(
        "--format",
        choices=("parquet", "csv", "table"),
        help="of all four inputs; by default a location that ends in .csv is comma-separated and any other is Parquet",
    )

    parser = argparse.ArgumentParser(
        prog="nearsky", description="Plausible weather for any place."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    report_parser = subparsers.add_parser(
        "report",
        parents=[format_parser],
        help="report on a sample of places, as one file",
    )
    report_parser.add_argument(
        "--size", type=int, default=SAMPLE_SIZE, help="how many places to draw"
    )
    report_parser.add_argument(
        "--limit", type=int, default=SAMPLE_LIMIT, help="the largest size to accept"
    )
    report_parser.set_defaults(action=_write_sampled_report)

    full_report_parser = subparsers.add_parser(
        "full-report", parents=[format_parser], help="report on every place"
    )
    full_report_parser.set_defaults(action=_write_full_report, build=report.full_report)

    csv_report_parser = subparsers.add_parser(
        "csv-report",
        parents=[paths_parser],
        help="report on every place key of CSV inputs",
    )
    csv_report_parser.set_defaults(
        action=_write_full_report, build=report.keyed_report, format="csv"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[settings_parser], help="run any job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=plans.get_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each input table as <name>.parquet",
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where a job that writes files of its own keeps them",
    )
    run_parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="save the result as Parquet instead of showing its first rows",
    )
    run_parser.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        seed=args.seed, year=args.year, uniform_days=args.uniform_days, zone=args.zone
    )


def _read_input(name: str, args: argparse.Namespace) -> DataFrame:
    spark = _get_spark_session()
    location = getattr(args, name)
    input_format = args.format or (
        "csv" if location.lower().endswith(".csv") else "parquet"
    )
    if input_format == "csv":
        lines_df = deliveries.read_lines(spark, location)
        needs_ids = name == "places" and args.command != "csv-report"
        return (
            deliveries.parse_places_with_ids(lines_df)
            if needs_ids
            else deliveries.parse_input_table(name, lines_df)
        )
    return (
        spark.table(location)
        if input_format == "table"
        else read_parquet(spark, name, location)
    )


def _write_sampled_report(args: argparse.Namespace) -> None:
    settings = _settings(args)
    report_df = report.build_sampled_report(
        *(_read_input(name, args) for name in REPORT_INPUTS), args.size, settings
    )
    write_report(
        report.format_report(report_df, settings), args.output, single_file=True
    )


def _write_full_report(args: argparse.Namespace) -> None:
    settings = _settings(args)
    report_df = args.build(
        *(_read_input(name, args) for name in REPORT_INPUTS), settings
    )
    write_report(report.format_report(report_df, settings), args.output)


def _run_job(args: argparse.Namespace) -> None:
    job = plans.get_jobs()[args.job]
    options = {"output": args.output, "settings": _settings(args)}
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(_get_spark_session(), args.data, **job_kwargs)
    if args.result:
        replace_table(result_df, args.result)
    else:
        result_df.show(truncate=False)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in plans.get_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
