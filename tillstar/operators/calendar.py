"""Calendars, date filters and gap-free daily series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    explode,
    last_day,
    lead,
    lit,
    month,
    quarter,
    row_number,
    sequence,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

from tillstar.functions.dates import date_key, month_label, quarter_label
from tillstar.periods import Period

MONTH_KEY = "month_key"

_SATURDAY = 5


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build a date dimension with one row per day of `period`, in order. Uses ISO weeks and English names."""
    offsets_df = spark.range(period.days, numPartitions=1)
    dates_df = offsets_df.select(
        date_add(lit(period.first), col("id").cast("int")).alias("full_date")
    )
    return dates_df.select(*build_calendar_columns("full_date"))


def build_covering_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension with one row per day of every year that appears in `date_col`."""
    years_df = (
        df.select(trunc(date_col, "year").alias("first"))
        .where("first IS NOT NULL")
        .distinct()
    )
    dates = sequence("first", last_day(add_months("first", 11)))
    return years_df.select(explode(dates).alias("full_date")).select(
        *build_calendar_columns("full_date")
    )


def build_calendar_columns(date_col: str) -> list[Column]:
    """Return the date dimension columns derived from `date_col`."""
    is_weekend = weekday(date_col) >= _SATURDAY
    columns = {
        "date_key": date_key(date_col),
        "full_date": col(date_col),
        "day": dayofmonth(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "week_number": weekofyear(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "is_weekend": is_weekend,
        "is_weekday": ~is_weekend,
        "year_quarter": quarter_label(date_col),
        "year_month": month_label(date_col),
    }
    return [column.alias(name) for name, column in columns.items()]


def during(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Filter to rows whose `date_col` is within `period`, pruning partitions if the table is partitioned by month."""
    if MONTH_KEY in df.columns:
        start_month, end_month = (
            bound.year * 100 + bound.month for bound in (period.first, period.last)
        )
        df = df.where(col(MONTH_KEY).between(start_month, end_month))
    return df.where(col(date_col).between(period.first, period.last))


def fill_missing_days(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
    period: Period,
) -> DataFrame:
    """Return one row per key and day of `period`, filling missing `value_cols` with 0.

    `df` must have at most one row per key and day, all within `period`. Each row is exploded into
    the dates up to the next row, which avoids joining against a cross product of keys and dates.
    """
    key_window = Window.partitionBy(*keys).orderBy(date_col)
    is_first = row_number().over(key_window) == 1
    intervals_df = df.withColumns(
        {
            "_first": when(is_first, lit(period.first)).otherwise(col(date_col)),
            "_last": coalesce(
                date_sub(lead(date_col).over(key_window), 1), lit(period.last)
            ),
        }
    )
    exploded_df = intervals_df.withColumn("_day", explode(sequence("_first", "_last")))
    is_source_date = col("_day") == col(date_col)
    filled_cols = (
        coalesce(when(is_source_date, col(name)), lit(0)).alias(name)
        for name in value_cols
    )
    return exploded_df.select(*keys, col("_day").alias(date_col), *filled_cols)
