"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from clerkwork.sources.catalog import TABLE_DDL


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    """Count each row, rounding doubles to 12 significant digits because floating-point sums are order-dependent."""
    return Counter(
        tuple(f"{v + 0.0:.12g}" if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    actual = _to_multiset(df.collect())
    expected = _to_multiset(expected_rows)
    assert {
        "extra": list(actual - expected)[:5],
        "missing": list(expected - actual)[:5],
    } == {"extra": [], "missing": []}


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = TABLE_DDL
) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` in DuckDB against the ``tables`` in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, statement: str, tables: Iterable[str] = TABLE_DDL
) -> None:
    columns, rows = run_sql(data_dir, statement, tables)
    assert df.columns == columns
    assert_rows(df, rows)
