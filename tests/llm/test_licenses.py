import pytest

from tests.llm.support import (
    alphanumeric_words,
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tillstar.llm import queries
from tillstar.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from tillstar.llm.licenses import scan_licenses


def find_base_phrase_positions(text):
    words = alphanumeric_words(text)
    phrases = [(alphanumeric_words(t.text), t.label) for t in BASE_PHRASES]
    positions = range(len(words))
    return [
        (i, label)
        for i in positions
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def collect_notices(spark, texts, **options):
    scanned_df = scan_licenses(table(spark, enumerate(texts)), **options)
    return [row["notices"] for row in collect_dicts(scanned_df.orderBy("doc_id"))]


def test_phrases_match_brute_force_on_edge_case_rows(shuffling):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        (4, "CC-BY-NC cc by nc cc by by nc"),
        (None, "Under the MIT license"),
    ]
    rows += [
        (5, "under the mit, the mit license"),
        (6, "apache\nlicense (version 2.0)"),
        (7, "écc by nc"),
    ]
    rows += [
        (8, "cc by nc"),
        (8, "cc by nc"),
        (8, "x cc by nc"),
        (9, " ".join([*generate_words(80_000, 9), "cc_by_nc"])),
    ]
    rows += [(10, "cc by nc " * 5000)]
    results = collect_dicts(
        scan_licenses(with_conflicting_columns(table(shuffling, rows)), BASE_PHRASES)
    )
    assert len(results) == len(rows)
    for row in results:
        assert row["n_words"] == len(alphanumeric_words(row["text"]))
        assert [
            (notice["start"], notice["label"]) for notice in row["notices"]
        ] == find_base_phrase_positions(row["text"])
    assert_conflicting_columns_preserved(results)


def test_each_template_matches_only_its_own_label(spark):
    results = collect_notices(
        spark,
        [f"Some words before. {template.text} And after." for template in TEMPLATES],
    )
    assert [{notice["label"] for notice in notices} for notices in results] == [
        {t.label} for t in TEMPLATES
    ]
    assert all(
        max(notice["similarity"] for notice in notices) == 1 for notices in results
    )


def test_merges_nearby_alignment_diagonals_and_rejects_shuffled_words(spark):
    words = generate_words(40, "notice")
    edited = words[:12] + ["two", "more"] + words[12:25] + words[26:]
    shuffled = words[:2] + words[28:] + words[15:28] + words[2:15]
    texts = [
        " ".join(["lead", *variant])
        for variant in (edited, words + words, shuffled, words[2:], words[:15])
    ]
    results = collect_notices(
        spark,
        texts,
        templates=[LicenseTemplate("own", " ".join(words), " ".join(words[:2]))],
    )
    assert [[(n["start"], n["end"]) for n in notices] for notices in results] == [
        [(1, 42)],
        [(1, 41), (41, 81)],
        [],
        [],
        [],
    ]
    assert 0.9 < results[0][0]["similarity"] < 1


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert collect_notices(spark, []) == []
    with pytest.raises(ValueError, match="3 words"):
        collect_notices(spark, [], templates=[LicenseTemplate("mit", "MIT License")])


def test_query_matches_brute_force(spark, sample_export):
    def build_expected_row(doc_id, text):
        starts = [pos for pos, _ in find_base_phrase_positions(text)]
        labels = {label for _, label in find_base_phrase_positions(text)}
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            doc_id,
            len(alphanumeric_words(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )

    docs = collect_dicts(queries.read_table(spark, sample_export, "documents"))
    result_df = queries.license_scan(spark, sample_export)
    assert_same_rows(
        result_df.drop("labels", "score"),
        [build_expected_row(row["doc_id"], row["text"]) for row in docs],
    )
    assert result_df.where("labels LIKE '%gpl-3%' AND score = 1").count() == sum(
        "GNU" in row["text"] for row in docs
    )
