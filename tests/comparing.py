"""Helpers for comparing Spark results with DuckDB results or Python values, ignoring row order."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, Row

from cohortmill.operators.sizing import SMALL_BYTES_SETTING
from cohortmill.sources.datasets import SCHEMAS

# Disable the small-input and broadcast thresholds so that tiny inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    SMALL_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a table for each dataset in ``data_dir``.

    Views are avoided because DuckDB may then rely on Parquet statistics that exclude NaN and miss those values.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == list(expected.columns)
        for (name, spark_type), sql_type in zip(
            result.dtypes, map(str, expected.types)
        ):
            assert (
                _SQL_TYPES.get(spark_type, sql_type) == sql_type
            ), f"{name} is {spark_type}, expected {sql_type}"
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates. NaN equals NaN, and floats use a tolerance."""
    actual, expected = (
        sorted((_normalize_value(tuple(row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        value = sorted(value.items())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
