"""Tests for reading raw input files and for the tables written by the ingestion jobs."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, substring_index, transform

from nearsky.functions.parsing import field_text, split_fields
from nearsky.plans import ingest, places
from nearsky.sources import deliveries
from nearsky.sources.tables import Tables
from tests.support import assert_same_rows, make_dataframe, values


def split(spark, lines):
    fields = transform(split_fields(col("line")), field_text)
    return [
        row[0]
        for row in make_dataframe(spark, "line string", [(line,) for line in lines])
        .select(fields)
        .collect()
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_rows(spark, quoting):
    rng = random.Random(2)
    field_counts = rng.choices(range(1, 6), k=2_000)
    rows = [
        ["".join(rng.choices('a ,"\\é|', k=rng.randrange(5))) for _ in range(count)]
        for count in field_counts
    ]
    rows.append(['x",' * 100_000, *["wide"] * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert split(spark, buffer.getvalue().splitlines()) == [
        [field or None for field in row] for row in rows
    ]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # The malformed lines are synthetic test data.
    assert (
        split(spark, ['"open,a', 'a,"b"c', 'a"b,c', ' "a",b', 'a,"b""', '"'])
        == [None] * 6
    )


def test_lines_are_numbered_per_file_across_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "long.csv": [f"line {n}" * (n % 4) for n in range(500)],
        "short.csv": ["only"],
        "other.csv": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    lines = deliveries.read_lines(spark, str(tmp_path)).withColumn(
        "file_path", substring_index("file_path", "/", -1)
    )
    assert values(lines) == sorted(
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.scan_observations, ["observations"]),
        (ingest.scan_places, ["places"]),
        (ingest.scan_station_lists, ["stations", "station_codes"]),
    ],
)
def test_every_line_is_loaded_or_rejected_with_raw_text(
    spark, awkward_dir, tmp_path, job, tables
):
    result = job(spark, awkward_dir, output=str(tmp_path))
    key_cols = ["file_path", "line_no"]
    loaded_keys = [
        key
        for table in tables
        for key in values(spark.read.parquet(f"{tmp_path}/{table}"), *key_cols)
    ]
    assert sorted(loaded_keys) == values(result.filter("accepted"), *key_cols)
    rejected = Tables(spark, awkward_dir)["csv_lines"].join(
        result.filter("not accepted"), key_cols, "left_semi"
    )
    assert rejected.count() > 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected"), rejected)


def test_clean_observations_overwrites_output_and_preserves_raw_rejected_rows(
    spark, awkward_dir, tmp_path
):
    ingest.clean_observations(spark, awkward_dir, output=str(tmp_path))
    result = ingest.clean_observations(spark, awkward_dir, output=str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/observations"),
        result.filter("accepted").drop("accepted"),
    )
    raw = Tables(spark, awkward_dir)["observations"]
    assert result.count() == raw.count()
    rejected = raw.join(result.filter("accepted"), "record_id", "left_anti")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected"), rejected)


def test_valid_and_rejected_places_are_written_separately(spark, awkward_dir, tmp_path):
    result = places.validate_places(spark, awkward_dir, output=str(tmp_path))
    assert set(values(result, "status")) == {
        "ok",
        "no_point",
        "swapped",
        "out_of_range",
        "no_key",
        "repeat",
    }
    valid = result.filter("status = 'ok'")
    assert values(spark.read.parquet(f"{tmp_path}/places"), "place_id") == values(
        valid, "place_id"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select(result.columns),
        result.filter("status <> 'ok'"),
    )
