"""Sale timestamp parsing and calendar keys, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    date_from_unix_date,
    dayofmonth,
    find_in_set,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    upper,
    when,
    year,
)

# Till (POS) timestamps use dd-MMM-yyyy hh.mm.ss a, case-insensitive, e.g. 07-Feb-2026 01.05.09 PM.
_TILL_TIMESTAMP_PATTERN = (
    r"\A\d\d-[A-Za-z]{3}-(?!0000)\d{4} (?:0[1-9]|1[0-2])\.[0-5]\d\.[0-5]\d [AaPp][Mm]\z"
)
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

_SECONDS_PER_DAY = 86_400

UNDATED_MONTH = 0


def sale_date(text: Column) -> Column:
    """Parse the date from a till timestamp, returning null for malformed text or invalid dates.

    Casting an ISO date is faster than pattern-based parsing under any Spark time parser policy.
    """
    month = find_in_set(upper(text.substr(4, 3)), lit(_MONTHS))
    iso_date = concat_ws(
        "-", text.substr(8, 4), month.cast("string"), text.substr(1, 2)
    )
    return when(text.rlike(_TILL_TIMESTAMP_PATTERN), iso_date.try_cast("date"))


def parse_sale_timestamp(text: Column, day: Column) -> Column:
    """Parse a till timestamp as UTC, given its `sale_date` in `day`. Return null if `day` is null."""
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (13, 16, 19)
    )
    is_pm = text.substr(22, 1).isin("P", "p").cast("int")
    seconds_since_midnight = (hour % 12 + is_pm * 12) * 3600 + minute * 60 + second
    midnight_epoch_seconds = unix_date(day).cast("bigint") * _SECONDS_PER_DAY
    return timestamp_seconds(midnight_epoch_seconds + seconds_since_midnight)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def date_key(day: Column | str) -> Column:
    """Return `day` as a YYYYMMDD integer key."""
    return year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Return `day` as a YYYYMM integer. Never null, so it is safe to use as a partition key."""
    return coalesce(year(day) * 100 + F.month(day), lit(UNDATED_MONTH))


def month_label(day: Column | str) -> Column:
    """Format `day` as a month label, e.g. 2026-01."""
    return date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    """Format `day` as a quarter label, e.g. 2026-Q1."""
    return date_format(day, "yyyy-QQQ")
