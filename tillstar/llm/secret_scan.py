"""Detect secrets in text by regex patterns and entropy, using native Spark expressions.

All expressions are evaluated per row, so a scan requires no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillstar.llm import columns
from tillstar.llm.columns import let


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format.

    A match is reported if capture group `group` has at least `min_length` characters. The group
    must end where the match ends.
    """

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from `alphabet`.

    A run is reported if any `window` consecutive characters reach `min_bits` of entropy per
    character. It must also match every regex in `mix`, which excludes words and plain numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mix: tuple[str, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}", min_length=16),
    SecretPattern("hex", "[0-9a-f]{32,}", min_length=32),
)

_ALPHANUMERIC = string.digits + string.ascii_letters

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0, ("[0-9]", "[A-Fa-f]")),
    CharacterClass(
        "entropy_alphanumeric",
        _ALPHANUMERIC,
        20,
        3.6,
        ("[0-9][A-Za-z]+[0-9]", "[G-Zg-z]"),
    ),
    CharacterClass(
        "entropy_base64",
        f"{_ALPHANUMERIC}+/_-",
        28,
        4.3,
        ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]"),
    ),
)

# Common high-entropy false positives: UUIDs, integrity hashes, alphabets and placeholders.
ALLOW_LIST = (
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^sha(1|256|384|512)-",
    "(?i)abcdefghij|0123456789",
    "(?i)example|placeholder|changeme|dummy",
)


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the spans of `text` that contain a secret.

    Each span has `start`, `kind`, `end` and `value_start`, the offset of the secret value itself.
    Offsets are zero-based code point positions and `end` is exclusive. Spans of different kinds may
    overlap. They are sorted by start, then by rule order. Candidates that match a regex in
    `allow_list` skip the entropy check; known patterns are always reported.

    Null or empty text yields no spans, and long text is scanned in full. Only `text` is read, so
    other columns, null ids, duplicate rows and empty DataFrames do not affect the scan.
    """
    if not patterns and not classes:
        raise ValueError("Give at least one pattern or character class")
    text = columns.empty_if_null(text)
    span_arrays = [
        _find_pattern_spans(text, pattern, rank)
        for rank, pattern in enumerate(patterns)
    ]
    if classes:
        span_arrays.append(
            _find_entropy_spans(text, classes, allow_list, len(patterns))
        )
    return transform(
        sort_array(concat(*span_arrays)), lambda span: span.dropFields("rank")
    )


def redact_spans(
    text: Column, secret_spans: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each span's value in `text` with `placeholder`, merging overlapping or adjacent values."""

    def replace_ranges(characters: Column, ranges: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], size(characters))
        segments = zip_with(
            starts,
            ends,
            lambda pos, end: array_join(columns.between(characters, pos, end), ""),
        )
        return array_join(segments, placeholder)

    def redact(ranges: Column) -> Column:
        redacted = let(
            split(text, ""), lambda characters: replace_ranges(characters, ranges)
        )
        return when(size(ranges) > 0, redacted).otherwise(text)

    return let(
        let(
            secret_spans,
            lambda spans: columns.merge_spans(spans["value_start"], spans["end"]),
        ),
        redact,
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of any `window` consecutive characters of `run`.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Sliding
    the window changes only two counts, so the sum is updated incrementally. It uses fixed-point
    arithmetic to avoid accumulating rounding error.
    """
    scale = 1 << 32
    terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window + 2)
    ]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.alias("least"),
        )

    def compute_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            counts = acc["counts"]
            entering = codes[index]
            leaving = get(codes, index - window)
            delta = term_deltas[counts[entering]] - coalesce(
                term_deltas[counts[leaving] - 1], lit(0)
            )
            total = acc["total"] + when(entering == leaving, 0).otherwise(delta)
            updated_counts = transform(
                counts,
                lambda count, code: count
                + (code == entering).cast("int")
                - code.eqNullSafe(leaving).cast("int"),
            )
            return make_state(
                updated_counts,
                total,
                when(index >= window - 1, least(acc["least"], total)),
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0), lit(None).cast("long")
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, slide_window
        )["least"]

    codes = transform(
        split(run, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - let(codes, compute_min_total) / (scale * window)


def _find_pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        value = (
            regexp_extract(match["value"], pattern.regex, pattern.group)
            if pattern.group
            else match["value"]
        )
        return _make_span(
            match["start"],
            rank,
            pattern.kind,
            match["end"],
            match["end"] - length(value),
        )

    spans = transform(_find_regex_matches(text, pattern.regex), to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= pattern.min_length
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    """Extract candidate strings in one pass, then check each character class's runs within them."""

    def is_not_allowlisted(candidate: Column) -> Column:
        allow_regex = "|".join(f"(?:{regex})" for regex in allow_list)
        return ~candidate["value"].rlike(allow_regex) if allow_regex else lit(True)

    def scan_candidate(candidate: Column) -> Column:
        return concat(
            *(
                _find_high_entropy_runs(candidate, rule, rank)
                for rank, rule in enumerate(classes, first_rank)
            )
        )

    run_regex = _build_run_regex(
        "".join(rule.alphabet for rule in classes), min(rule.window for rule in classes)
    )
    return flatten(
        transform(
            F.filter(_find_regex_matches(text, run_regex), is_not_allowlisted),
            scan_candidate,
        )
    )


def _find_high_entropy_runs(
    candidate: Column, rule: CharacterClass, rank: int
) -> Column:
    def is_high_entropy(run: Column) -> Column:
        has_required_mix = run["value"].rlike(
            "^" + "".join(f"(?=.*?{regex})" for regex in rule.mix)
        )
        return when(
            has_required_mix,
            max_window_entropy(run["value"], rule.alphabet, rule.window)
            >= rule.min_bits,
        )

    def to_span(run: Column) -> Column:
        start = candidate["start"] + run["start"]
        return _make_span(
            start, rank, rule.kind, candidate["start"] + run["end"], start
        )

    runs = _find_regex_matches(
        candidate["value"], _build_run_regex(rule.alphabet, rule.window)
    )
    return transform(F.filter(runs, is_high_entropy), to_span)


def _build_run_regex(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _make_span(
    start: Column, rank: int, kind: str, end: Column, value_start: Column
) -> Column:
    fields = {
        "start": start,
        "rank": lit(rank),
        "kind": lit(kind),
        "end": end,
        "value_start": value_start,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_regex_matches(text: Column, regex: str) -> Column:
    """Return each match's `start`, `end` and `value`. Offsets are prefix sums of match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        def make_match(value: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        gaps = F.slice(split(text, regex), 1, size(values))
        ends = columns.prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return when(size(values) > 0, zip_with(values, ends, make_match)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(regex), 0), add_offsets)
