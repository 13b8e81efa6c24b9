"""Compare Spark results with expected rows, such as DuckDB results on the same staging tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_staging_database(staging_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(staging_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, staging_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    expected = create_staging_database(staging_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    rows = actual_df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating float error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each data file under the directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values, then by rounded floats, using exact floats only to break ties."""
    non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [f"{round(value, 6) + 0.0:.7e}" for value in floats], floats
