"""Helpers for writing synthetic test data as Parquet files."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.extracts import get_extract
from tillstar.sources.schemas import SOURCE_SCHEMAS

Rows = Sequence[Mapping]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_day(days: float) -> datetime:
    """Return the UTC timestamp `days` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def create_arrow_table(rows: Rows, schema: str) -> pa.Table:
    """Create an Arrow table from `rows` and a DDL `schema`. Missing values become null."""
    fields = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from `rows`, each a mapping or a tuple in `schema` column order."""
    column_names = [column.split()[0] for column in schema.split(",")]
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(records, schema))


def write_export(folder: Path, **tables: Rows) -> str:
    """Write `tables` to an export folder and return its path. All other source tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.pop(name, ()), schema),
            get_extract(str(folder), name).path,
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def read_exported_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(get_extract(folder, name).path).to_pylist()


def append_export_file(folder: Path, name: str, rows: Rows) -> None:
    """Write `rows` for the table or feed `name` to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    # Write to a hidden file, which Spark ignores, so a running stream never reads a partial file.
    pq.write_table(create_arrow_table(rows, SOURCE_SCHEMAS[name]), folder / ".arriving")
    (folder / ".arriving").rename(folder / f"delivery-{file_index:03}.parquet")
