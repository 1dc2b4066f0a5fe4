"""Tests for writing and reading report files."""

from __future__ import annotations

import re
from datetime import date

import pytest

from nearsky import Settings
from nearsky.plans import reports
from nearsky.sources import monthly_export
from nearsky.sources.report_files import (
    FIELDS,
    CorruptReportError,
    read_report,
    write_report,
)
from tests.support import (
    add_input_files,
    assert_same_rows,
    list_data_files,
    make_dataframe,
    get_fixture_dir,
    read_sorted_lines,
    run_sql,
    values,
)

LINE = "ABC|-27.0,131.45|2016-03-09T00:00:00.000+11:00|Partial Cloudy|20.0|1014.8|59"
LINE_PATTERN = re.compile(
    r"([A-Z]{3,4})?\|-?\d+\.\d\d?,-?\d+\.\d\d?\|2016-\d\d-\d\dT00:00:00\.000\+1[01]:00"
    r"\|(Rainy|Windy|Humid|Cloudy|Partial Cloudy|Sunny|Clear Sky)\|(20|-?\d+\.\d)(\|-?\d+(\.\d*[1-9])?){2}"
)


def test_place_report_overwrites_output_with_single_file(spark, tmp_path):
    (tmp_path / "part-earlier.csv").write_text("earlier output\n")
    rows = reports.place_report(
        spark, get_fixture_dir("sf0.01"), output=str(tmp_path)
    ).collect()
    assert len(list_data_files(tmp_path)) == 1
    assert read_sorted_lines(tmp_path) == sorted(
        "|".join(field or "" for field in row) for row in rows
    )
    assert len(rows) > 300
    assert all(LINE_PATTERN.fullmatch(line) for line in read_sorted_lines(tmp_path))


@pytest.mark.parametrize("name", ["notes.txt", "part-0.parquet", ".profile"])
def test_write_report_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("not a report")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write_report(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "not a report"


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    for line_count in (1, 2):
        write_report(spark.range(line_count), str(tmp_path / "report [1] {a}"))
    assert read_sorted_lines(tmp_path) == ["0", "1"]


def test_empty_report_writes_single_empty_file(spark, empty_dir, tmp_path):
    reports.place_report(spark, empty_dir, output=str(tmp_path))
    assert [file.read_text() for file in list_data_files(tmp_path)] == [""]


def test_report_matches_worked_example(spark, tmp_path):
    places = [
        (1, "Twin", "VA", -30.5, 140.0),
        (2, "Twin", "VA", -30.004, 140.1),
        (3, "Far", "ZU", -12.345, 131.0),
    ]
    days = dict(
        run_sql(add_input_files(tmp_path, places=places), "assign_random_date")
        .select([0, 2])
        .to_pandas()
        .to_numpy()
    )
    data_dir = add_input_files(
        tmp_path,
        stations=[("South", -30, 140), ("North", -12, 131)],
        station_codes=[("South", "STH"), ("North", "NTH")],
        observations=[
            (1, str(days[1]), "South", "1", "2"),
            (
                2,
                str(days[2]),
                "South",
                "10",
                "30",
                "0",
                "11",
                "20",
                "40.0",
                "1012.50",
                "No",
            ),
            (3, str(days[3]), "North", "NA", "30", "NA", "NA", "NA", "NA", "NA", "NA"),
        ],
    )
    assert values(
        reports.place_report_multi_file(
            spark, data_dir, settings=Settings(zone="Australia/Perth")
        )
    ) == [
        f"NTH|-12.35,131.0|{days[3]}T00:00:00.000+08:00|Clear Sky|20|1001|55",
        f"STH|-30.0,140.1|{days[2]}T00:00:00.000+08:00|Sunny|20.0|1012.5|40",
    ]


def test_size_limit_applies_only_to_single_file_report(spark, awkward_dir):
    with pytest.raises(ValueError, match="above the limit of 440"):
        reports.place_report(spark, "/no/such/folder", size=441)
    full_report = reports.place_report_multi_file(spark, awkward_dir, size=600)
    assert_same_rows(
        reports.place_report_multi_file(spark, awkward_dir, size=10**12), full_report
    )


def test_full_report_and_coded_history_write_returned_rows(
    spark, awkward_dir, tmp_path
):
    reports.place_report_all(spark, awkward_dir, output=str(tmp_path))
    assert read_sorted_lines(tmp_path) == sorted(
        run_sql(awkward_dir, "write_delimited")[0].to_pylist()
    )
    rows = reports.export_coded_history(
        spark, get_fixture_dir("sf0.001"), output=str(tmp_path)
    ).collect()
    assert read_sorted_lines(tmp_path) == sorted(
        "|".join(field or "" for field in row[1:]) for row in rows
    )


def test_codes_with_special_characters_round_trip(spark, tmp_path):
    codes = [None, "", " ", " pad ", "\tÉ", "a\nb", "a\r\nb", "a\rb", "#", "NA"]
    codes += ["a|b", '"', '""', 'a"b', '"a"', "back\\", '\\"']
    rows = [(code, *LINE.split("|")[1:]) for code in codes]
    report = make_dataframe(spark, ", ".join(f"{name} string" for name in FIELDS), rows)
    write_report(report, str(tmp_path))
    assert values(read_report(spark, str(tmp_path), len(codes)), "code") == [
        None,
        None,
        *sorted(filter(None, codes)),
    ]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "line",
    [
        LINE.removesuffix("|59"),
        LINE + "|surplus",
        LINE.replace(",131.45", ""),
        LINE.replace("+11:00", ""),
        LINE.replace("03-09", "02-30"),
        LINE.replace("Partial", "Partly"),
        LINE.replace("1014.8", "high"),
    ],
)
def test_read_report_raises_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "part-0.csv").write_text(f"{LINE}\n{line}\n")
    with pytest.raises(CorruptReportError, match="1 of the 2 lines"):
        read_report(spark, str(tmp_path))


def test_read_report_raises_on_line_count_mismatch(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(f"{LINE}\n")
    with pytest.raises(CorruptReportError, match="holds 1 lines, not 2"):
        read_report(spark, str(tmp_path), expected_lines=2)


def test_interrupted_export_resumes_without_rewriting_completed_months(
    spark, monkeypatch, awkward_dir, tmp_path
):
    def write_and_fail_in_may(lines, path):
        write_report(lines.limit(2) if path.endswith("2016-05") else lines, path)
        if path.endswith("2016-05"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly_export, "write_report", write_and_fail_in_may)
        reports.resumable_report_export(spark, awkward_dir, output=str(tmp_path))
    completed_months = values(
        monthly_export.read_manifest(spark, str(tmp_path)), "month_start"
    )
    assert completed_months == [date(2016, month, 1) for month in range(1, 5)]
    month_dirs = [tmp_path / f"lines/{month:%Y-%m}" for month in completed_months]
    mtimes = {
        file: file.stat().st_mtime_ns
        for month_dir in month_dirs
        for file in list_data_files(month_dir)
    }

    for _ in range(2):
        manifest = reports.resumable_report_export(
            spark, awkward_dir, output=str(tmp_path)
        )
        assert_same_rows(manifest, run_sql(awkward_dir, "resumable_report_export"))
    assert read_sorted_lines(tmp_path / "lines") == sorted(
        run_sql(awkward_dir, "write_delimited")[0].to_pylist()
    )
    assert mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items()
    )


def test_overflowing_readings_round_trip(spark, tmp_path):
    day = run_sql(
        add_input_files(tmp_path, places=[(1, "Town", "VA", -30, 140)]),
        "assign_random_date",
    )["drawn_day"][0]
    # The extreme readings are synthetic test data.
    extremes = [("1e39", "1"), ("-1e39", "1"), ("1e39", "-1e39"), ("1e30", "0")]
    data_dir = add_input_files(
        tmp_path,
        stations=[("South", -30, 140)],
        station_codes=[("South", "STH")],
        observations=[
            (record_id, str(day), "South", *pair)
            for record_id, pair in enumerate(extremes)
        ],
    )
    written, parsed = (
        job(spark, data_dir)
        for job in (reports.place_report_all, reports.read_back_report)
    )
    temperatures = sorted(map(str, values(parsed, "temperature")))
    assert temperatures == sorted(map(str, values(written, "temperature")))
    assert {"inf", "-inf", "nan"} < set(temperatures)
    assert values(parsed, "temperature_filled") == [False] * 4
