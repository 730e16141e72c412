"""Assertions that compare a job's result with its reference SQL or with hand-computed rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.definitions import build_sql_query
from spendlens.sources.tables import SCHEMAS


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(job_name: str, data_dir) -> list[dict]:
    """Run a job's reference SQL and return the rows as dictionaries."""
    return run_sql(build_sql_query(job_name), data_dir).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0, "") if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        round(value, 5) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-7)
    if isinstance(actual, list | tuple) and expected is not None:
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    first_difference = next(
        (
            (actual_row, expected_row)
            for actual_row, expected_row in pairs
            if not _values_match(actual_row, expected_row)
        ),
        None,
    )
    assert first_difference is None, f"got, wanted: {first_difference}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_rows(result_df: DataFrame, expected) -> None:
    """Assert that a result matches the expected tuples, ignoring row order and with a tolerance for floats."""
    table = result_df.toArrow()
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    expected_rows = [
        tuple(
            float(v) if is_float and v is not None else v
            for v, is_float in zip(row, float_mask, strict=True)
        )
        for row in expected
    ]
    _assert_same_rows(_to_tuples(table), expected_rows)


def assert_records(result_df: DataFrame, expected: list[dict]) -> None:
    """Assert that a result matches a non-empty list of dictionaries, ignoring keys that are not result columns."""
    assert expected
    columns = result_df.columns
    assert_rows(result_df, [tuple(row[name] for name in columns) for row in expected])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    _assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir) -> None:
    """Assert that a result matches the output of a DuckDB query."""
    assert_same_table(result_df.toArrow(), run_sql(query, data_dir))


def assert_matches_reference_sql(result_df: DataFrame, job_name: str, data_dir) -> None:
    """Assert that a result matches the output of the reference SQL for ``job_name``."""
    assert_matches_sql(result_df, build_sql_query(job_name), data_dir)
