"""Helpers for comparing tables."""

import csv
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from holdfast.sources.tables import SCHEMAS, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(folder, name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Compare as multisets, with NaN equal to NaN and floats equal within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, tolerance: float = 1e-9
) -> None:
    expected = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall(), tolerance)


def _sort_rows(table: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them."""
    normalized = [
        tuple(
            cell.astimezone(UTC) if isinstance(cell, datetime) else cell for cell in row
        )
        for row in table
    ]
    float_cols = {
        index
        for row in normalized
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in float_cols
        ]
        return [
            exact_key,
            [
                (row[i] is not None, row[i] != row[i], row[i])
                for i in sorted(float_cols)
            ],
        ]

    return sorted(normalized, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_csv_parts(path: Path | str) -> list[dict[str, str]]:
    """Read the records of a CSV file or a folder of part files with Python's ``csv`` module."""
    records = []
    for part_file in (
        [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("[!._]*.csv"))
    ):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
