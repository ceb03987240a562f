"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import table
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.secret_scan import max_window_entropy, redact_spans, find_secret_spans

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def random_string(alphabet, length):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string("0123456789abcdef", 40)
MIXED = random_string(string.ascii_letters + string.digits, 36)


def base_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, regex, group, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def evaluate_expression(spark, texts, expression):
    df = (
        table(spark, enumerate(texts))
        .repartition(2)
        .select("doc_id", expression(col("text")).alias("value"))
    )
    return [
        row["value"] for row in sorted(collect_dicts(df), key=lambda row: row["doc_id"])
    ]


def collect_spans(spark, texts, **options):
    spans_per_doc = evaluate_expression(
        spark, texts, lambda text: find_secret_spans(text, **options)
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


def test_known_patterns_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEF123456",
        HEX,
        HEX[:16],
        "😀é",
        "\n",
    ]
    rng = random.Random(3)
    texts = [
        None,
        "",
        "token=secret: abcdefghij",
        "toKen=12345678",
        "passwd=1234567",
        f"😀 {HEX} " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    assert collect_spans(spark, texts, classes=()) == list(map(base_spans, texts))


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    texts = [
        "a" * 8,
        "abcdefgh",
        *(random_string("abcdefgh"[: 2 + n % 7], n) for n in range(8, 60)),
    ]
    expected = [
        max(entropy(text[i : i + 8]) for i in range(len(text) - 7)) for text in texts
    ]
    assert evaluate_expression(
        spark, texts, lambda text: max_window_entropy(text, "abcdefgh", 8)
    ) == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_per_character_class(spark):
    texts = [
        f"é {HEX.upper()}.",
        f"x {MIXED}",
        f"{MIXED[:18]}+/{MIXED[18:]}",
        "z" * 200 + MIXED,
    ]
    assert collect_spans(spark, texts) == [
        [("entropy_hex", 2, 42)],
        [("entropy_alphanumeric", 2, 38)],
        [("entropy_base64", 0, 38)],
        [("entropy_alphanumeric", 0, 236)],
    ]


def test_ignores_words_numbers_and_allowlisted_strings(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433",
        "org/2020/the-quick-brown-fox-jumps",
    ]
    texts += [
        "A1" * 20,
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        f"sha256-{MIXED}",
        f"{MIXED}EXAMPLE",
    ]
    assert collect_spans(spark, texts) == [[]] * len(texts)
    assert collect_spans(spark, [MIXED, HEX], allow_list=[f"^{MIXED}$", HEX]) == [
        [],
        [("hex", 0, 40)],
    ]
    assert collect_spans(spark, []) == []


def test_redaction_replaces_all_detected_secrets(spark):
    texts = [None, "", "clean", f'😀 token = "{HEX}" and {MIXED}', f"{HEX} é " * 5000]
    redacted = evaluate_expression(
        spark, texts, lambda text: redact_spans(text, find_secret_spans(text))
    )
    assert redacted == [
        None,
        "",
        "clean",
        '😀 token = "[SECRET]" and [SECRET]',
        "[SECRET] é " * 5000,
    ]
    assert collect_spans(spark, redacted) == [[]] * len(texts)


def test_secret_scan_query_matches_brute_force(spark, sample_export):
    def build_expected_row(doc_id, text):
        spans = base_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        )
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind, *_ in BASE_PATTERNS),
            digest.hexdigest(),
        )

    docs = collect_dicts(queries.read_table(spark, sample_export, "documents"))
    result_df = queries.secret_scan(spark, sample_export)
    assert_same_rows(
        result_df.drop("spans"),
        [build_expected_row(row["doc_id"], row["text"]) for row in docs],
    )
    assert result_df.where("spans != ''").count() == sum(
        bool(base_spans(row["text"])) for row in docs
    )
