"""Readers for point-of-sale (POS) transaction CSV files.

Each file has a header line, and fields are mapped by position. If a line has too many or too few
fields, or an invalid number, its parseable fields are kept and its raw text goes to `_rescued_data`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    from_csv,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from tillstar.sources.extracts import file_stream_options
from tillstar.sources.schemas import POS_FILE_SCHEMA

FIELDS = tuple(column.split()[0] for column in POS_FILE_SCHEMA.split(","))

_CSV_SCHEMA = f"{POS_FILE_SCHEMA}, _rescued_data string"

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Spark's CSV parser fails on lines with a very large number of fields. Read with a separator that
# never occurs in the data, so the reader only drops headers and blank lines, then truncate each
# line to the declared fields and their trailing comma before parsing.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\x1f\x00\x1e\x00", "quote": ""}
_DECLARED_FIELDS_PATTERN = f'^(?:(?:"[^"]*+")*+[^,]*+,?+){{{len(FIELDS)}}}'

# The CSV reader skips lines that contain only spaces and control characters.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def read_pos_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all POS files currently in `source_dir` as bronze rows."""
    return _parse_lines(
        spark.read.schema("line string").options(**_RAW_LINE_OPTIONS).csv(source_dir)
    )


def stream_pos_files(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream POS files as bronze rows, processing each file once as it lands in `source_dir`."""
    reader = spark.readStream.schema("line string").options(**_RAW_LINE_OPTIONS)
    reader = reader.options(**file_stream_options(files_per_batch))
    return _parse_lines(reader.csv(source_dir))


def read_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the `header` and data line count (`sale_lines`) per `_source_file` in `source_dir`."""
    # Large files are read in blocks, and the generated IDs only follow line order within a block.
    line_position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines_df = spark.read.text(source_dir).where(col("value").rlike(_NON_BLANK_PATTERN))
    indexed_df = lines_df.withColumns(
        {"_source_file": col("_metadata.file_path"), "place": line_position}
    )
    return indexed_df.groupBy("_source_file").agg(
        min_by("value", "place").alias("header"), (count("*") - 1).alias("sale_lines")
    )


def parse_raw_fields(line: Column) -> Column:
    """Parse the declared fields of `line` into a struct of raw strings."""
    return from_csv(
        _extract_declared_fields(line),
        ", ".join(f"{name} string" for name in FIELDS),
        _CSV_OPTIONS,
    )


def count_fields(line: Column) -> Column:
    """Count the fields in `line`, ignoring commas inside quotes."""
    return regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(",")) + 1


def _extract_declared_fields(line: Column) -> Column:
    return regexp_extract(line, _DECLARED_FIELDS_PATTERN, 0)


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    line = col("line")
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "_rescued_data"}
    return lines_df.withColumn(
        "sale", from_csv(_extract_declared_fields(line), _CSV_SCHEMA, options)
    ).select(
        *(f"sale.{name}" for name in FIELDS),
        when(isnotnull("sale._rescued_data"), line).alias("_rescued_data"),
        current_timestamp().alias("_ingestion_timestamp"),
        col("_metadata.file_path").alias("_source_file"),
    )
