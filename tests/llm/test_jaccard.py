import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    ascii_lower,
    split_words,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tillstar.llm import queries, queries_sql
from tillstar.llm.jaccard import jaccard_join


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [item for item in shingle_sets if item[0] is not None and item[1]], 2
    ):
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(str(threshold)):
            min_id, max_id = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def assert_matches_brute_force(spark, rows, width, threshold, **options):
    join_result = jaccard_join(
        table(spark, rows).repartition(3), width, threshold, **options
    )
    labelled_df = join_result.labelled().select("doc_id", "n_shingles", "component_id")
    assert_same_rows(labelled_df, brute_force(rows, width, threshold))
    return join_result


def assert_links_are_counted(spark, rows, width, threshold, **options):
    shingle_sets = {row: shingles(row[1], width) for row in rows if row[0] is not None}
    link_counts = Counter()
    for a, b in combinations([row for row in shingle_sets if shingle_sets[row]], 2):
        if Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        ) >= Fraction(str(threshold)):
            link_counts.update((a, b))
    join_result = jaccard_join(
        table(spark, rows), width, threshold, count_links=True, **options
    )
    assert_same_rows(
        join_result.labelled().select("doc_id", "n_links"),
        [(row[0], link_counts[row]) for row in rows],
    )


def generate_near_duplicates(count):
    """Generate edits of base texts and earlier variants, with similarities above and below typical thresholds."""
    rng = random.Random(2)
    texts = [generate_words(length, length) for length in (12, 40, 110, 200)]
    while len(texts) < count:
        words = list(rng.choice(texts[:4] if rng.random() < 0.7 else texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = generate_words(rng.randint(0, 2), rng.random(), 6)
        texts.append(words)
    return list(zip(rng.sample(range(10_000), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, 0.9, 250_000), (3, 0.9, 2500), (5, 0.8, 1500)]
)
def test_components_are_exact_regardless_of_block_size(
    shuffling, width, threshold, block
):
    rows = generate_near_duplicates(300)
    links = collect_tuples(
        assert_matches_brute_force(
            shuffling, rows, width, threshold, block_shingles=block
        ).links
    )
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    assert all(
        len(shingle_sets[a] & shingle_sets[b]) / len(shingle_sets[a] | shingle_sets[b])
        == similarity
        >= threshold
        for a, b, similarity in links
    )


def test_matches_brute_force_without_rare_shingles(spark):
    rows = [
        (doc_id, " ".join(generate_words(doc_id % 14, doc_id, 9)))
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, rows, 1, 0.85)


def test_counts_links_across_cell_blocks_and_edge_case_rows(shuffling):
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, ""),
        (None, "twice"),
        (-4, "twice"),
        (-4, "twice"),
        (-5, "TWICE"),
        (-5, "other"),
    ]
    assert_links_are_counted(
        shuffling,
        generate_near_duplicates(300) + edge_case_rows,
        3,
        0.9,
        block_shingles=6000,
    )


def test_pair_in_multiple_cells_is_counted_once(spark):
    rows = [
        (doc_id, " ".join(generate_words(doc_id % 30, doc_id, 16)))
        for doc_id in range(300)
    ]
    assert_links_are_counted(spark, rows, 1, 0.6)


def test_link_count_is_linear_for_large_near_duplicate_cluster(spark):
    words = generate_words(200, "base")
    rows = [(doc_id, " ".join([*words, f"ending{doc_id}"])) for doc_id in range(1500)]
    join_result = jaccard_join(table(spark, rows), block_shingles=50_000)
    assert [row["doc_id"] for row in collect_dicts(join_result.deduplicated())] == [0]
    assert join_result.links.count() == 1499


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    ten_words = generate_words(10, "ten", 10**6)
    long_doc_words = generate_words(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "Two words"),
        (6, "two\tWORDS"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, " ".join(ten_words + ["x", "y"])),
        (10, " ".join(ten_words + ["x"])),
        (11, " ".join(ten_words)),
    ]
    rows += [
        (None, "two words"),
        (12, "twice"),
        (12, "twice"),
        (13, "twice"),
        (13, "other"),
        (14, "other"),
    ]
    rows += [
        (15, " ".join(long_doc_words)),
        (16, " ".join(long_doc_words[9000:])),
        (17, " ".join(long_doc_words[:80_000])),
    ]
    assert_matches_brute_force(spark, rows, 3, 0.9)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(3, "same"), (2, "same"), (None, "same"), (4, None), (5, None)])
    )
    deduplicated_df = jaccard_join(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert {row["doc_id"] for row in collect_dicts(deduplicated_df)} == {2, None, 4, 5}
    assert_conflicting_columns_preserved(collect_dicts(deduplicated_df))


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_empty_input(spark, count_links):
    assert (
        collect_dicts(
            jaccard_join(table(spark, []), count_links=count_links).labelled()
        )
        == []
    )


def test_query_matches_reference_sql(spark, sample_export):
    assert_matches_sql(
        queries.ngram_jaccard(spark, sample_export),
        sample_export,
        queries_sql.NGRAM_JACCARD_SQL,
    )
