"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripmart.crosscheck import crosscheck_sql, with_shared_ctes
from tripmart.sources.schemas import INPUT_SCHEMAS


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.from_arrow(
                pq.read_table(Path(folder) / f"{table_name}.parquet")
            ).create(table_name)
        return pa.table(connection.sql(query))


def query_rows(folder: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the ``facts``, ``clean`` and ``locations`` CTEs."""
    return to_tuples(run_sql(folder, with_shared_ctes(query)))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Convert rows to tuples, replacing NaN with a string so that it compares equal to itself."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in ascending order."""
    return [row[0] for row in df.select(name).orderBy(name).collect()]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (extra.most_common(3), missing.most_common(3)) == ([], [])


def assert_matches_crosscheck(actual: DataFrame, job: Callable, folder: str) -> None:
    assert_same_rows(actual, run_sql(folder, crosscheck_sql(job)))
