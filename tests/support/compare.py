"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Processing-time columns, whose values differ between runs.
_AUDIT_TIMESTAMP_COLUMNS = {"processed_at", "gold_processed_at", "_ingestion_timestamp"}


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, exposing each Parquet file in `folder` as a view named after the file."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            if file.stem in sql:
                connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Mapping | tuple]
) -> None:
    """Assert that rows and their counts match in any order, comparing doubles to nine significant digits."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
        expected = collect_tuples(expected)
    expected_tuples = (
        (
            tuple(row.get(name) for name in actual.columns)
            if isinstance(row, Mapping)
            else row
        )
        for row in expected
    )
    _assert_same_tuples(collect_tuples(actual), expected_tuples)


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that `actual` has the columns, types and rows returned by `sql`, excluding audit timestamps."""
    expected_table = run_sql(folder, sql)
    audit_columns = _AUDIT_TIMESTAMP_COLUMNS.intersection(actual.columns)
    actual_table = actual.toArrow()
    assert all(actual_table[name].null_count == 0 for name in audit_columns)
    actual_table = actual_table.drop_columns(list(audit_columns))
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    _assert_same_tuples(
        *(
            [tuple(row.values()) for row in t.to_pylist()]
            for t in (actual_table, expected_table)
        )
    )


def _assert_same_tuples(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalise_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}\n"
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def _normalise_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value
