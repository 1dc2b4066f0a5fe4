"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from fnmatch import fnmatch
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import nearsky
from nearsky import plans
from nearsky.cli import main
from nearsky.sources.deliveries import FOLDERS
from nearsky.sources.tables import REPORT_INPUTS, Tables
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_fixture_dir,
    read_sorted_lines,
    run_sql,
)


def make_input_args(resolve_input):
    return [
        arg
        for name in REPORT_INPUTS
        for arg in (f"--{name.replace('_', '-')}", str(resolve_input(name)))
    ]


def expected_lines(data_dir, name):
    return sorted(run_sql(data_dir, name)[0].to_pylist())


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Write the fixture delivery to disk as CSV files and return its directory."""
    directory = tmp_path_factory.mktemp("delivery")
    for line in (
        pq.read_table(f"{get_fixture_dir('sf0.01')}/csv_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        path = directory / line["file_path"]
        path.parent.mkdir(exist_ok=True)
        with path.open("a", encoding="utf-8", newline="") as file:
            file.write(line["line_text"] + "\r\n")
    return directory


def test_oversized_sample_exits_with_status_1_before_reading_input(tmp_path):
    arguments = [
        "report",
        *make_input_args(lambda name: "/no/such/input"),
        "--output",
        f"{tmp_path}/out",
        "--size",
        "441",
    ]
    command = [sys.executable, "-m", "nearsky", *arguments]
    source_root = Path(nearsky.__file__).parents[1]
    result = subprocess.run(
        command, cwd=source_root, capture_output=True, text=True, timeout=120
    )
    assert (result.returncode, result.stderr) == (
        1,
        "nearsky: the sample size 441 is above the limit of 440\n",
    )
    assert not (tmp_path / "out").exists()


def test_report_from_parquet_depends_on_seed(spark, awkward_dir, tmp_path):
    arguments = [
        "report",
        *make_input_args(lambda name: f"{awkward_dir}/{name}.parquet"),
        "--output",
        str(tmp_path),
    ]
    assert main(arguments) == 0
    assert read_sorted_lines(tmp_path) == expected_lines(
        awkward_dir, "write_single_file"
    )
    assert main([*arguments, "--seed", "7"]) == 0
    assert len(list_data_files(tmp_path)) == 1
    assert read_sorted_lines(tmp_path) not in (
        [],
        expected_lines(awkward_dir, "write_single_file"),
    )


def test_full_report_reads_catalog_tables(spark, awkward_dir, tmp_path):
    for name in REPORT_INPUTS:
        Tables(spark, awkward_dir)[name].createOrReplaceTempView(f"listed_{name}")
    main(
        [
            "full-report",
            *make_input_args(lambda name: f"listed_{name}"),
            "--format",
            "table",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_sorted_lines(tmp_path) == expected_lines(awkward_dir, "write_delimited")


def test_report_from_csv_files_matches_report_from_csv_lines_table(
    spark, delivery, tmp_path
):
    main(
        [
            "csv-report",
            *make_input_args(lambda name: delivery / FOLDERS[name]),
            "--output",
            str(tmp_path),
        ]
    )
    rows = (
        run_sql(get_fixture_dir("sf0.01"), "place_report_from_csv")
        .drop_columns("place_key")
        .to_pylist()
    )
    assert read_sorted_lines(tmp_path) == sorted(
        "|".join(field or "" for field in row.values()) for row in rows
    )


def run_sampled_report(directory, place_files, size):
    """Run the sampled report on the given place files, with one station that is sunny on every day of 2015."""
    days = [
        f"2015-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 32)
    ]
    lines_by_file = {
        "stations": ["City,latitude,longitude", "Alder,-30,140"],
        "observations": [
            "Date,Location,Evaporation,Sunshine",
            *(f"{day},Alder,NA,12" for day in days),
        ],
        "station_codes": ["Location_Name,IATA_ICAO_CODE", "Alder,ALD"],
        **{
            f"places.csv/{name}": ["name,state,lat,lon", *lines]
            for name, lines in place_files.items()
        },
    }
    (directory / "places.csv").mkdir(parents=True)
    for name, lines in lines_by_file.items():
        (directory / f"{name}.csv").write_text("\n".join(lines))
    options = [
        "--output",
        str(directory / "out"),
        "--size",
        str(size),
        "--year",
        "2015",
        "--uniform-days",
    ]
    main(["report", *make_input_args(lambda name: directory / f"{name}.csv"), *options])
    return read_sorted_lines(directory / "out")


def test_sampled_report_is_independent_of_csv_file_names(spark, tmp_path):
    towns = [f"Town{number},VA,-30.{number},140" for number in range(1, 10)]
    lines = run_sampled_report(tmp_path / "first", {"towns": towns}, size=5)
    assert len(set(lines)) == 5
    assert all(
        fnmatch(line, "ALD|-30.?,140.0|2015-*|Sunny|20|1001|55") for line in lines
    )
    assert (
        run_sampled_report(
            tmp_path / "second", {"a": towns[:4], "b": towns[4:]}, size=5
        )
        == lines
    )


def test_invalid_csv_places_are_filtered_after_sampling(spark, tmp_path):
    towns = [
        f"Town{number},VA,-30.{number},{140 if number % 2 else 'NA'}"
        for number in range(1, 10)
    ]
    sampled_ids = sorted(
        range(1, 10), key=lambda number: md5(f"42|sample|{number}".encode()).hexdigest()
    )[:5]
    positions = [
        line.split("|")[1]
        for line in run_sampled_report(tmp_path, {"towns": towns}, size=5)
    ]
    assert 0 < len(positions) < 5
    assert positions == [
        f"-30.{number},140.0" for number in sorted(sampled_ids) if number % 2
    ]


def test_rejects_output_option_for_job_that_does_not_use_it(capsys):
    assert (
        main(
            [
                "run",
                "history_gaps",
                "--data",
                "/no/such/input",
                "--output",
                "/no/such/output",
            ]
        )
        == 1
    )
    assert "--result" in capsys.readouterr().err


def test_jobs_can_be_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        plans.get_jobs()
    )
    path_args = [
        "--data",
        awkward_dir,
        "--output",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    main(["run", "validate_places", *path_args])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(awkward_dir, "validate_places"),
    )
    assert list_data_files(tmp_path / "out" / "rejected")
