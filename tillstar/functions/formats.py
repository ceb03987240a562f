"""Locale-independent display formatters that preserve nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, date_format, format_number, when


def rupees(amount: Column) -> Column:
    """Format an amount as INR, e.g. ₹12,345.60, with any minus sign before the symbol."""
    # Round half up first, because format_number rounds half to even.
    rounded = F.round(amount, 2)
    return concat(
        when(rounded < 0, "-₹").otherwise("₹"), format_number(F.abs(rounded), 2)
    )


def whole_number(count: Column) -> Column:
    """Format a count with thousands separators, e.g. 12,345."""
    return format_number(count, 0)


def year_month_day(day: Column) -> Column:
    """Format `day` as an ISO date, e.g. 2026-01-31."""
    return date_format(day, "yyyy-MM-dd")


def plain(value: Column) -> Column:
    """Cast `value` to a string using Spark's default formatting."""
    return value.cast("string")


FORMATTERS = {
    "rupees": rupees,
    "whole_number": whole_number,
    "year_month_day": year_month_day,
    "plain": plain,
}
