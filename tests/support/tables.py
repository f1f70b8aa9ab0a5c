"""Helpers for writing small input tables, reading job output and comparing rows."""

import csv
import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from careatlas.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def write_file(path: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows to Parquet with the schema of table ``name``. Tuples map by position; omitted columns are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_report(folder: str, name: str) -> dict:
    return json.loads(Path(folder, name).read_text())


def read_json_lines(folder: str, name: str) -> list[dict]:
    parts = sorted(Path(folder, name).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def read_csv_parts(folder: str, name: str) -> list[dict]:
    records = []
    for part in sorted(Path(folder, name).glob("part-*")):
        with part.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(folder, f"{name}.parquet").exists():
                connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def as_dicts(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        [row.asDict(recursive=True) for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_float_values, [
        value for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(as_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys() and all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
