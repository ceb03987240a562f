"""Helpers for registering schemas, tables and views in the Spark catalog.

All tables are external, so these operations never modify data files.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from tillstar.operators.literals import quoted
from tillstar.storage.filesystem import Location

_LAYOUT_PROPERTY = "tillstar.layout"


def create_schema(spark: SparkSession, name: str, folder: Location) -> None:
    """Create the catalog schema for the tables in `folder` if it does not exist."""
    # Use a dedicated subdirectory, because dropping a schema deletes everything in its location.
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quoted(folder / '_schema')}"
    )


def register_table(
    spark: SparkSession,
    table_name: str,
    schema_ddl: str,
    location: str,
    comment: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register `table_name` (`schema.table`) as an external Parquet table at `location`.

    An existing table with the same layout is altered in place, so it keeps its grants and stays
    available.
    """
    # SET LOCATION does not update partitions, so a partitioned table's layout includes its location.
    layout_spec = (
        f"{schema_ddl} {list(partition_by)} {location if partition_by else ''}"
    )
    layout_hash = hashlib.sha256(layout_spec.encode()).hexdigest()
    if spark.catalog.tableExists(table_name):
        if (
            _get_table_properties(spark, table_name).get(_LAYOUT_PROPERTY)
            == layout_hash
        ):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {quoted(location)}")
            spark.sql(f"COMMENT ON TABLE {table_name} IS {quoted(comment)}")
            return
        # Dropping a managed table would delete its files.
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and is not an external table; choose another name"
            )
        spark.sql(f"DROP TABLE {table_name}")
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {partitioning} COMMENT {quoted(comment)} "
        f"LOCATION {quoted(location)} TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{layout_hash}')"
    )


def set_partitions(
    spark: SparkSession, table_name: str, partitions: Collection[str]
) -> None:
    """Sync the table's registered partitions to `partitions`, given as paths like `a=1/b=2`."""
    existing = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()}
    if stale := sorted(existing - set(partitions)):
        spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(_partition_clause, stale))}"
        )
    add_partitions(spark, table_name, sorted(set(partitions) - existing))


def add_partitions(
    spark: SparkSession, table_name: str, partitions: Collection[str]
) -> None:
    """Add `partitions` to the table, skipping any that are already registered."""
    if partitions:
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, partitions))}"
        )


def publish_view(spark: SparkSession, view_name: str, query: str, comment: str) -> None:
    """Create or replace the view `view_name` (`schema.view`)."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} COMMENT {quoted(comment)} AS {query}"
    )


def _get_table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())


def _partition_clause(folder: str) -> str:
    return f"PARTITION ({folder.replace('/', ', ')})"
