"""Helpers for comparing query results against their reference SQL."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame

from tripflow.sqlfiles import load_sql

TABLES = (
    "raw_trips",
    "reissued_trips",
    "zones",
    "zone_files",
    "published_files",
    "landed_files",
)

# Columns whose values the reference SQL cannot reproduce.
NONDETERMINISTIC_COLUMNS = ("ingestion_timestamp", "file_count")

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def _package_name(query: Callable) -> str:
    return query.__module__.rpartition(".")[0]


def has_sql(query: Callable) -> bool:
    return (files(_package_name(query)) / "sql" / f"{query.__name__}.sql").is_file()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the dataset's tables, copied in because Parquet statistics ignore NaN."""
    conn = duckdb.connect()
    for table in TABLES:
        conn.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the local time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    naive_columns = [
        [v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in column]
        for column in columns
    ]
    return list(zip(*naive_columns, strict=True))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows like ``collect_rows``, but as dicts keyed by column name."""
    return [dict(zip(df.columns, row, strict=True)) for row in collect_rows(df)]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns, with nulls first."""
    rows = sorted(
        collect_rows(df.select(*columns)),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _sort_key(row: Sequence) -> tuple:
    exact_key = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_key = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"\n     got {row}\nexpected {expected_row}"


def assert_same_trips(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that the trips are equal as multisets, ignoring nondeterministic columns such as ingestion time."""
    columns = expected.drop(*NONDETERMINISTIC_COLUMNS).columns
    assert_same_rows(
        collect_rows(actual.select(*columns)), collect_rows(expected.select(*columns))
    )


def assert_matches_sql(query: Callable, result: DataFrame, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the query's reference SQL."""
    expected = connect_duckdb(data_dir).sql(
        load_sql(_package_name(query), query.__name__)
    )
    actual = result.drop(*NONDETERMINISTIC_COLUMNS)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True)), (
        actual.dtypes,
        expected.columns,
        types,
    )
    assert_same_rows(collect_rows(actual), expected.fetchall())
