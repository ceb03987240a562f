"""String cleaning. Trimming removes outer spaces only; tabs and inner spaces are preserved."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    trim,
    upper,
    url_decode,
)


def blank_to_null(text: Column | str) -> Column:
    """Trim `text`, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def title_case(text: Column | str) -> Column:
    """Trim `text` and capitalise each space-separated word, returning null if blank."""
    return initcap(blank_to_null(text))


def match_key(text: Column | str) -> Column:
    """Trim and uppercase an ID or name for case-insensitive matching."""
    # Replace "i" first, because `upper` maps it to a dotted capital I in a Turkish locale.
    return upper(replace(trim(text), lit("i"), lit("I")))


def match_key_sql(column: str) -> str:
    """Return the SQL equivalent of `match_key` for use in view definitions."""
    return f"upper(replace(trim({column}), 'i', 'I'))"


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9 from `text`."""
    return regexp_replace(text, "[^0-9]", "")


def file_name(uri: Column | str) -> Column:
    """Return the last path segment of a file URI, with percent escapes decoded."""
    segment = substring_index(uri, "/", -1)
    # Escape "+" first, because url_decode uses form encoding and would decode it as a space.
    return url_decode(replace(segment, lit("+"), lit("%2B")))


def to_snake_case(name: str) -> str:
    """Convert a PascalCase name to snake_case, e.g. `BillingStateCode` to `billing_state_code`."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
