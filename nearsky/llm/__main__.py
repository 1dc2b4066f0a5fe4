"""Run one corpus job on a directory of tables: ``python -m nearsky.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nearsky.llm.jobs import JOBS
from nearsky.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and save its result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m nearsky.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="holds each table as <name>.parquet",
        )
        subparser.add_argument(
            "--result",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs[args.job](spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
