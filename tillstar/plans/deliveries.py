"""Audits of incoming till files that show till operators what to correct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    btrim,
    col,
    isnull,
    lit,
    lower,
    split,
    transform,
    when,
)

from tillstar.plans.layers import open_layers
from tillstar.sources.till_files import (
    FIELDS,
    count_fields,
    parse_raw_fields,
    read_headers,
)

_NUMERIC_COLUMNS = ("quantity", "selling_price", "discount_amount")


def audit_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare the header of each file in `landing_dir` with the expected columns.

    Fields are loaded by position, so swapping two columns of the same type fails no quality rule and
    produces no rescued data. `binds_correctly` is false for such a file; extra trailing columns are
    harmless.
    """
    expected = array(*map(lit, FIELDS))
    actual = transform(split("header", ","), lambda name: lower(btrim(name, lit('" '))))
    misplaced = F.filter(
        expected,
        lambda name, index: ~array_position(actual, name).isin(lit(0), index + 1),
    )
    differences = {
        "missing_columns": array_except(expected, actual),
        "unknown_columns": array_except(actual, expected),
        "misplaced_columns": misplaced,
    }
    return read_headers(spark, landing_dir).select(
        "_source_file",
        "sale_lines",
        *(array_join(names, ",").alias(kind) for kind, names in differences.items()),
        (F.slice(actual, 1, len(FIELDS)) == expected).alias("binds_correctly"),
    )


def rescued_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each rescued row's field count and the raw text of numeric fields that failed to parse."""
    rescued = (
        open_layers(spark, folder)
        .bronze("transactions")
        .where("_rescued_data IS NOT NULL")
    )
    raw_line = col("_rescued_data")
    unparsed_values = (
        when(isnull(name), col("written")[name]).alias(f"unreadable_{name}")
        for name in _NUMERIC_COLUMNS
    )
    return rescued.withColumn("written", parse_raw_fields(raw_line)).select(
        "_source_file",
        "transaction_id",
        count_fields(raw_line).alias("field_count"),
        *unparsed_values,
    )
