"""Convert Python values to SQL literals, Spark expressions and small DataFrames that need no Python worker."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def quoted(text: object) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = str(text).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def literal_array(values: Sequence[Any], element_type: str) -> Column:
    """Build a constant array column from `values`, which must be JSON-serializable."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from `rows`, with `schema` given as a DDL string."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognise as empty."""
    return spark.createDataFrame([], schema).limit(0)
