"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nearsky.plans import sql
from nearsky.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_fixture_dir(scale: str) -> str:
    """Return the directory of the shared fixture tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Omitted columns are null."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
        ),
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a Spark DataFrame using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_input_files(directory: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Append a Parquet file to each named input table in ``directory``. Other missing tables get an empty file."""
    for name in SCHEMAS:
        path = directory / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                path / f"{len(list(path.iterdir()))}.parquet",
            )
    return str(directory)


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.register(
                f"{table}_rows", pq.read_table(f"{data_dir}/{table}.parquet")
            )
            connection.sql(f"CREATE TABLE {table} AS SELECT * FROM {table}_rows")
        return connection.sql(sql.get_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars for a single column. Nulls sort first."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def list_data_files(directory: Path | str) -> list[Path]:
    """Recursively list the part files under a directory."""
    return sorted(Path(directory).rglob("part-*"))


def read_sorted_lines(directory: Path | str) -> list[str]:
    """Return the sorted lines of all part files under a directory."""
    return sorted(
        line
        for file in list_data_files(directory)
        for line in file.read_text(encoding="utf-8").splitlines()
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def great_circle_miles(first: Sequence[float], second: Sequence[float]) -> float:
    """Return the great-circle distance in miles between two (latitude, longitude) points."""
    delta_lon = abs(first[1] - second[1])
    sin_half_dlat = math.sin(math.radians(first[0] - second[0]) / 2)
    sin_half_dlon = math.sin(math.radians(min(delta_lon, 360 - delta_lon)) / 2)
    cos_lat_product = math.prod(
        math.sin(math.radians(90 - abs(point[0]))) for point in (first, second)
    )
    return (
        2
        * 3959
        * math.asin(
            math.sqrt(min(1, sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )
