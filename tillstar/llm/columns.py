"""Column expressions for the words and spans of a single text. All are evaluated in the JVM."""

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# Java's named character classes are ASCII-only and match much faster than a negated list of ranges.
WORD_PATTERN = r"\S+"
_ALPHANUMERIC_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def empty_if_null(text: Column) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def extract_alphanumeric_words(text: Column) -> Column:
    """Extract runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowercased = translate(
        empty_if_null(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_ALPHANUMERIC_WORD_PATTERN), 0)


def tokenize_phrase(phrase: str) -> list[str]:
    """Tokenize a Python string using the same rules as `extract_alphanumeric_words`."""
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", phrase.encode().lower().decode())


def between(items: Column, start: Column, end: Column) -> Column:
    """Slice an array from `start` to `end` (exclusive), at a cost independent of the array's length."""
    sliced = transform(sequence(start, end - 1), lambda index: items[index])
    return when(start < end, sliced).otherwise(array())


def hash_ngrams(tokens: Column, ngram_size: int) -> Column:
    """Return the 64-bit hash of each n-gram of `ngram_size` tokens, in order."""

    def compute_hashes(items: Column) -> Column:
        starts = when(
            size(items) >= ngram_size, sequence(lit(0), size(items) - ngram_size)
        )
        return transform(
            starts,
            lambda start: xxhash64(*(items[start + i] for i in range(ngram_size))),
        )

    return coalesce(let(tokens, compute_hashes), array())


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array by recursive doubling, in O(n log n) rather than O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - offset), lit(0))
        )

    def compute_sums(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items)).cast("int")), items, add_shifted
        )

    return let(numbers, compute_sums)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of (start, end) structs."""

    def merge_sorted(sorted_starts: Column, sorted_ends: Column) -> Column:
        merged_starts = F.filter(
            sorted_starts,
            lambda start, i: coalesce(start > get(sorted_ends, i - 1), lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda end, i: coalesce(get(sorted_starts, i + 1) > end, lit(True)),
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(starts),
        lambda s: let(sort_array(ends), lambda e: merge_sorted(s, e)),
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of (start, end) spans."""
    return total(transform(spans, lambda span: span["end"] - span["start"]))
