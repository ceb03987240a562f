import math
import random

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    split_words,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_dicts
from tillstar.llm import queries, queries_sql
from tillstar.llm.substrings import remove_repeated_passages


def brute_force(rows, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_passages(
        table(spark, rows).repartition(3), window, **options
    )
    normalised_text = r"trim(regexp_replace(coalesce(text, ''), '\\s+', ' '))"
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_words", "n_removed", normalised_text),
        brute_force(rows, window),
    )


def generate_overlapping_texts(count):
    """Yield documents built from slices of a shared source, with slice lengths around the window size."""
    rng = random.Random(1)
    source = generate_words(400, "source")
    for doc_id in rng.sample(range(-50, 5000), count):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(350)
            words += source[
                start : start + rng.choice([20, 49, 50, 51, 90])
            ] + generate_words(3, rng.random(), 3)
        yield doc_id, " ".join(words)


@pytest.mark.parametrize("group_leaves", [20_000, 8])
def test_removes_repeated_passages_with_and_without_prefix_skew(
    shuffling, group_leaves
):
    assert_matches_brute_force(
        shuffling, list(generate_overlapping_texts(150)), 50, group_leaves=group_leaves
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 300), (7, 3), (12, 2)])
def test_handles_small_vocabularies_and_periodic_text(spark, window, vocabulary):
    rows = [
        (doc_id, " ".join(generate_words(doc_id % 90, doc_id, vocabulary)))
        for doc_id in range(100)
    ]
    rows += [(200, "ha " * 300), (201, "ha " * 40 + "ho ha " * 40), (202, "ho ha " * 9)]
    assert_matches_brute_force(spark, rows, window, group_leaves=100)


def test_handles_edge_case_rows(spark):
    passage = " ".join(generate_words(60, "passage"))
    long_doc_words = generate_words(120_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, passage),
        (4, passage),
        (4, f"{passage} more"),
    ]
    rows += [
        (None, passage),
        (None, f"x {passage}"),
        (5, passage.upper()),
        (6, f"{passage} {passage}"),
    ]
    rows += [
        (7, " ".join(long_doc_words)),
        (8, "\n".join(["start", *long_doc_words[-5000:]])),
        (9, passage.replace(" ", "\xa0")),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    docs = table(spark, [(1, "a b c"), (2, "x\ty\na  b\nc\n\nz"), (3, None)])
    actual = collect_dicts(
        remove_repeated_passages(with_conflicting_columns(docs), 3).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == ["a b c", "x\ty\n\n\nz", None]
    assert [row["repeats"] for row in actual] == [[], [{"start": 2, "end": 5}], []]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert collect_dicts(remove_repeated_passages(table(spark, []))) == []


def test_substring_dedup_query_matches_sql(spark, sample_export):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_export),
        sample_export,
        queries_sql.SUBSTRING_DEDUP_SQL,
    )
